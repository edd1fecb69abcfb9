"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), windows AS (
    SELECT *, line || chr(10) || lead(line) OVER page || chr(10) || lead(line, 2) OVER page AS three
    FROM lines
    WINDOW page AS (PARTITION BY doc_id ORDER BY line_no)
), judged AS (
    SELECT *,
           coalesce(regexp_matches(three, '[^\x09-\x0D ]'), false)
           AND row_number() OVER (PARTITION BY three ORDER BY doc_id, line_no) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY line_no ROWS 2 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (cut) AS n_removed_lines,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT cut), '') AS text
FROM covered
GROUP BY doc_id
UNION ALL
SELECT doc_id, 0, 0, text FROM documents WHERE coalesce(text, '') = ''
"""
