"""DuckDB reference queries for the cleaning jobs."""

from tillroll.plans.inputs_sql import (
    ORDER_FIELDS,
    PERIOD_FIELDS,
    clean_sales_sql,
    mode_sql,
    comparison_key_sql,
    parse_date_sql,
    to_decimal_sql,
    round_half_even_sql,
    parse_number_sql,
    number_duplicates_sql,
    typed_orders_sql,
)
from tillroll.schemas import LABEL_COLUMNS, NUMBER_COLUMNS, ORDER_COLUMNS

CLEAN_SALES = clean_sales_sql("raw_orders")

DEDUP_ROWS = f"""
    SELECT {ORDER_FIELDS}, copies FROM ({number_duplicates_sql("raw_orders")}) WHERE copy_no = 1"""

COERCE_DATE = f"""
    SELECT *, {PERIOD_FIELDS},
           CASE WHEN order_date IS NOT NULL THEN 'ok'
                WHEN date_text IS NULL THEN 'missing' ELSE 'unreadable' END AS status
    FROM (SELECT order_id, r.order_date AS date_text, {parse_date_sql("r.order_date")} AS order_date
          FROM raw_orders r)"""

_PARSED_NUMBERS = ", ".join(
    f"{parse_number_sql('r.' + name)} AS {name}" for name in NUMBER_COLUMNS
)
_UNREADABLE_COUNT = " + ".join(
    f"(r.{name} IS NOT NULL AND {parse_number_sql('r.' + name)} IS NULL)::INT"
    for name in NUMBER_COLUMNS
)
COERCE_NUMERIC = f"SELECT order_id, {_PARSED_NUMBERS}, {_UNREADABLE_COUNT} AS unreadable_fields FROM raw_orders r"

DROP_MISSING = f"""
    SELECT * FROM ({typed_orders_sql("raw_orders")}) WHERE order_date IS NOT NULL AND sales IS NOT NULL"""

_MODES = {name: mode_sql(name, "raw_orders") for name in LABEL_COLUMNS}
_MODE_FILLS = ", ".join(
    f"coalesce(r.{name}, {mode}) AS {name}" for name, mode in _MODES.items()
)
_MODE_FILL_COUNT = " + ".join(
    f"(r.{name} IS NULL AND {mode} IS NOT NULL)::INT" for name, mode in _MODES.items()
)
IMPUTE_MODE = f"""
    SELECT order_id, {_MODE_FILLS}, {_MODE_FILL_COUNT} AS filled_fields FROM raw_orders r"""

IMPUTE_MEDIAN = """
    SELECT order_id,
           coalesce(l.profit::DOUBLE, median(l.profit::DOUBLE) OVER ()) AS profit,
           coalesce(l.quantity::DOUBLE, median(l.quantity::DOUBLE) OVER ()) AS quantity,
           l.profit IS NULL AND count(l.profit) OVER () > 0 AS profit_filled,
           l.quantity IS NULL AND count(l.quantity) OVER () > 0 AS quantity_filled
    FROM order_ledger l"""

FILTER_POSITIVE = "SELECT * FROM order_ledger WHERE sales > 0 AND quantity > 0"

DATE_FEATURES = f"""
    SELECT order_id, order_date, {PERIOD_FIELDS},
           coalesce(l.order_year <> year(order_date) OR l.order_month <> month(order_date), false)
               AS booked_elsewhere
    FROM order_ledger l"""

_OUTCOMES_CTE = f"""
    WITH all_rows AS ({typed_orders_sql("(" + number_duplicates_sql("raw_orders") + ")")}),
    usable AS (
        SELECT * FROM all_rows WHERE copy_no = 1 AND order_date IS NOT NULL AND sales IS NOT NULL),
    outcomes AS (
        SELECT *, CASE WHEN copy_no > 1 THEN 'duplicate'
                       WHEN order_date IS NULL THEN 'no_date'
                       WHEN sales IS NULL THEN 'no_sales'
                       WHEN sales <= 0 THEN 'sales_not_positive'
                       WHEN coalesce(quantity, (SELECT median(quantity) FROM usable)) > 0
                           THEN 'kept'
                       ELSE 'quantity_not_positive' END AS outcome
        FROM all_rows)"""

_FILL_MEASURES = " UNION ALL ".join(
    f"""SELECT 'filled_{name}', count(*) FROM outcomes
        WHERE outcome = 'kept' AND {name} IS NULL AND (SELECT count({name}) FROM usable) > 0"""
    for name in (*LABEL_COLUMNS, "profit", "quantity")
)
CLEANING_AUDIT = f"""{_OUTCOMES_CTE}
    SELECT 'input' AS measure, count(*) AS row_count FROM outcomes
    UNION ALL
    SELECT name, (SELECT count(*) FROM outcomes WHERE outcome = name)
    FROM unnest(['duplicate', 'no_date', 'no_sales', 'sales_not_positive',
                 'quantity_not_positive', 'kept']) AS names(name)
    UNION ALL {_FILL_MEASURES}"""

_RECONCILIATION_FILTERS = {
    "dashboard_sales": "profit IS NOT NULL",
    "no_profit_sales": "profit IS NULL",
    "duplicate_sales": "outcome = 'duplicate'",
    "undated_sales": "outcome = 'no_date'",
    "not_positive_sales": "outcome LIKE '%not_positive'",
    "kept_sales": "outcome = 'kept'",
}
_RECONCILIATION_SUMS = ", ".join(
    round_half_even_sql(
        f"coalesce(sum({to_decimal_sql('sales')}) FILTER (WHERE {predicate}), 0)"
    )
    + f" AS {name}"
    for name, predicate in _RECONCILIATION_FILTERS.items()
)
DASHBOARD_RECONCILIATION = f"""{_OUTCOMES_CTE}
    SELECT region, {_RECONCILIATION_SUMS} FROM outcomes WHERE sales IS NOT NULL GROUP BY region"""

_COMPARISON_KEYS = {
    name: comparison_key_sql(name) if name in NUMBER_COLUMNS else name
    for name in ORDER_COLUMNS
}
_DIFFERING_COLUMNS = ", ".join(
    f"IF(count(DISTINCT [{key_expr}]) > 1, '{name}', NULL)"
    for name, key_expr in _COMPARISON_KEYS.items()
)
ORDER_ID_CONFLICTS = f"""
    SELECT order_id, count(*) AS versions, sum(copies)::BIGINT AS raw_rows,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
           min({parse_number_sql("sales")}) AS min_sales, max({parse_number_sql("sales")}) AS max_sales
    FROM ({DEDUP_ROWS}) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""
