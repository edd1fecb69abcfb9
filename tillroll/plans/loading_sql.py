"""DuckDB reference queries for the loading jobs."""

from tillroll.plans.inputs_sql import (
    LABEL_FIELDS,
    ORDER_FIELDS,
    PERIOD_FIELDS,
    clean_sales_sql,
    comparison_key_sql,
    parse_date_sql,
    parse_number_sql,
)
from tillroll.schemas import HEADER_LINE, ORDER_COLUMNS, MAX_TEXT_LENGTHS

# The record regex has one capture group per field; lines that do not match are malformed.
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'
_RECORD_PATTERN = _FIELD_PATTERN + f"(?:,{_FIELD_PATTERN})?" * (len(ORDER_COLUMNS) - 1)
_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(IF(f.{column} LIKE '"%', replace(f.{column}[2:-2], '""', '"'), f.{column}), '')
        AS {column}"""
    for column in ORDER_COLUMNS
)

NUMBERED_RECORDS = f"""
    SELECT file_id, line_no, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line_text, '^{_RECORD_PATTERN}$', {list(ORDER_COLUMNS)}) AS f
          FROM order_csv_lines
          WHERE trim(line_text, ' ') <> '' AND line_text <> '{HEADER_LINE}'
            AND regexp_full_match(line_text, '{_RECORD_PATTERN}'))"""

CSV_SCAN = f"SELECT {ORDER_FIELDS} FROM ({NUMBERED_RECORDS})"

PREVIEW = f"""
    SELECT * FROM ({NUMBERED_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 5"""

CSV_SINK = "SELECT nullif(COLUMNS(*), '') FROM raw_orders"

CSV_TO_SALES_TABLE = clean_sales_sql(f"({CSV_SCAN})")


def _round_number_sql(column: str, scale: int) -> str:
    """Build SQL to parse and round a number. Magnitudes >= 1e15, far beyond the ledger's range, become 1e15."""
    value = parse_number_sql(column)
    return f"""CASE WHEN abs({value}) >= 1e15 THEN 1000000000000000 WHEN {value} = 0 THEN 0
                    WHEN {value} IS NOT NULL
                        THEN round(TRY_CAST(trim({column}) AS DECIMAL(38, 20)), {scale}) END"""


def _conform_to_ledger_sql(source: str) -> str:
    length_checks = " AND ".join(
        f"ifnull(length({column}), 0) <= {max_length}"
        for column, max_length in MAX_TEXT_LENGTHS.items()
    )
    return f"""
        SELECT * REPLACE (TRY_CAST(sales AS DECIMAL(10, 2)) AS sales,
                          TRY_CAST(profit AS DECIMAL(10, 2)) AS profit,
                          TRY_CAST(quantity AS INT) AS quantity), {PERIOD_FIELDS}
        FROM (SELECT * REPLACE ({parse_date_sql("order_date")} AS order_date, {_round_number_sql("sales", 2)} AS sales,
                                {_round_number_sql("profit", 2)} AS profit,
                                {_round_number_sql("quantity", 0)} AS quantity) FROM {source})
        WHERE {length_checks} AND abs(coalesce(sales, 0)) < 100000000
          AND abs(coalesce(profit, 0)) < 100000000
          AND coalesce(quantity, 0) BETWEEN -2147483648 AND 2147483647"""


TYPED_SALES_TABLE = _conform_to_ledger_sql("raw_orders")

LATEST_MESSAGES = f"""
    SELECT order_id, order_date, {LABEL_FIELDS}, sales, profit, quantity, order_year, order_month, feed_id
    FROM ({_conform_to_ledger_sql("order_feed")})
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1"""

LEDGER_UPSERT = f"""
    WITH winners AS ({LATEST_MESSAGES})
    SELECT * FROM winners
    UNION ALL SELECT *, NULL FROM order_ledger ANTI JOIN winners USING (order_id)"""

MONTHLY_REVENUE_REFRESH = f"""
    SELECT strftime(order_date, '%Y-%m') AS sales_month,
           coalesce(sum(sales) FILTER (WHERE state = 'before'), 0)::DOUBLE AS revenue_before,
           coalesce(sum(sales) FILTER (WHERE state <> 'before'), 0)::DOUBLE AS revenue_after,
           count(*) FILTER (WHERE state = 'before') - count(*) FILTER (WHERE state = 'kept')
               AS rows_removed,
           count(*) FILTER (WHERE state = 'added') AS rows_added
    FROM (SELECT order_date, sales, 'before' AS state FROM order_ledger
          UNION ALL
          SELECT order_date, sales, IF(feed_id IS NULL, 'kept', 'added') FROM ({LEDGER_UPSERT}))
    GROUP BY sales_month"""

_WEEKDAY_FEED = "(FROM order_feed WHERE isodow(sent_at) <= 5)"

LEDGER_COMPACTION = f"""
    WITH snapshot AS ({LEDGER_UPSERT.replace("order_feed", _WEEKDAY_FEED)}),
    late AS (FROM ({LATEST_MESSAGES}) ANTI JOIN {_WEEKDAY_FEED} USING (feed_id))
    SELECT *, IF(order_id IN (SELECT order_id FROM late), 'replaced', 'kept') AS row_state
    FROM snapshot
    UNION ALL SELECT *, 'added' FROM late"""

ORDER_HISTORY = f"""
    WITH opening AS (
        SELECT * FROM (SELECT DISTINCT * FROM ({_conform_to_ledger_sql("order_feed")}))
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL
        QUALIFY row({ORDER_FIELDS}) IS DISTINCT FROM
                lag(row({ORDER_FIELDS})) OVER (PARTITION BY order_id ORDER BY sent_at, feed_id))
    SELECT {ORDER_FIELDS}, (row_number() OVER versions)::INT AS version_no, feed_id,
           sent_at AS valid_from, lead(sent_at) OVER versions AS valid_to
    FROM opening WINDOW versions AS (PARTITION BY order_id ORDER BY sent_at, feed_id)
    UNION ALL
    SELECT {ORDER_FIELDS}, 0, NULL, NULL,
           (SELECT min(sent_at) FROM opening WHERE opening.order_id = order_ledger.order_id)
    FROM order_ledger"""

CSV_UPLOAD_AUDIT = f"""
    WITH resent AS (
        SELECT file_id, line_no FROM ({NUMBERED_RECORDS})
        QUALIFY file_id > min(file_id) OVER (
            PARTITION BY order_id, order_date, {LABEL_FIELDS},
                         {comparison_key_sql("sales")}, {comparison_key_sql("profit")}, {comparison_key_sql("quantity")})),
    judged AS (
        SELECT *, CASE WHEN line_text IS NULL OR trim(line_text, ' ') = '' THEN 'blank'
                       WHEN line_text = '{HEADER_LINE}' THEN 'header'
                       WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'quote'
                       WHEN NOT regexp_full_match(line_text, '{_RECORD_PATTERN}') THEN 'extra'
                       WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{8}}') THEN 'full'
                       ELSE 'short' END AS outcome
        FROM order_csv_lines)
    SELECT file_id, count(*) AS line_count,
           count(*) FILTER (outcome = 'blank') AS blank_lines,
           count(*) FILTER (outcome = 'header') AS header_lines,
           count(*) FILTER (outcome = 'quote') AS bad_quote_lines,
           count(*) FILTER (outcome = 'extra') AS extra_field_lines,
           count(*) FILTER (outcome IN ('full', 'short')) AS record_count,
           count(*) FILTER (outcome = 'short') AS short_records,
           count(resent.line_no) AS resent_records,
           min(judged.line_no) FILTER (outcome IN ('quote', 'extra')) AS first_bad_line
    FROM judged LEFT JOIN resent USING (file_id, line_no)
    GROUP BY file_id"""
