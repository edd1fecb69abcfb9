"""Sales models: encoding, fitting, evaluation, storage and scoring."""
