"""What every other layer stands on: the session, shared folders, staging and safe writes."""
