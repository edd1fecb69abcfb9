"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

Nothing else in tillroll imports this package. Its document operators share these rules:

- The input requires the columns `doc_id` (an integer) and `text`. Other columns pass through
  unchanged, unless an output column of the same name overwrites them.
- Null text is treated as an empty string. Text may have any length and is never truncated.
- Documents are ordered by `doc_id`, nulls last. Different texts with the same id are distinct
  documents, ordered by a hash of the text.
- Rows with the same id and text are one document and all receive the same result. Any number of
  such duplicates is distributed across tasks, provided that adaptive query execution is enabled.
- An empty input returns an empty result with the usual schema.
"""
