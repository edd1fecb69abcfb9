"""DuckDB reference queries for the exploration jobs."""

from itertools import product

from tillroll.plans.cleaning_sql import CLEAN_SALES, DEDUP_ROWS
from tillroll.plans.inputs_sql import (
    PERIOD_FIELDS,
    mode_sql,
    parse_date_sql,
    distinct_orders_sql,
    parse_number_sql,
)
from tillroll.schemas import NUMBER_COLUMNS, ORDER_COLUMNS

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, count({name}) AS non_null_count,
               count(*) - count({name}) AS null_count, count({parse_number_sql(name)}) AS number_count,
               count({parse_date_sql(name)}) AS date_count
        FROM raw_orders"""
    for position, name in enumerate(ORDER_COLUMNS, start=1)
)
SCHEMA_PROFILE = f"""
    SELECT column_name, column_no,
           CASE WHEN non_null_count = 0 THEN 'empty'
                WHEN number_count = non_null_count THEN 'number'
                WHEN date_count = non_null_count THEN 'date' ELSE 'text' END AS apparent_type,
           non_null_count, null_count, number_count, date_count
    FROM ({_COLUMN_COUNTS})"""

NULL_COUNTS = f"SELECT column_name, null_count FROM ({_COLUMN_COUNTS})"

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
               quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {parse_number_sql(name)} AS x FROM raw_orders)"""
    for name in NUMBER_COLUMNS
)

DUPLICATE_COUNT = f"""
    SELECT (SELECT count(*) FROM raw_orders) AS total_rows, count(*) AS distinct_rows,
           (SELECT count(*) FROM raw_orders) - count(*) AS duplicate_rows,
           count(*) FILTER (WHERE copies > 1) AS repeated_groups
    FROM ({DEDUP_ROWS})"""


def _correlations_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS pair_rows,
                   IF(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL)
                       AS correlation
            FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a, b in product([*NUMBER_COLUMNS, "order_month", "order_year"], repeat=2)
    )


def _group_totals_sql(key: str, measure: str, table: str) -> str:
    return f"""SELECT {key}, coalesce(sum({measure}), 0) AS total_{measure}
               FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}"""


CORRELATION_MATRIX = _correlations_sql("order_ledger")
SALES_BY_REGION = _group_totals_sql("region", "sales", f"({CLEAN_SALES})")
SALES_BY_CATEGORY = _group_totals_sql("category", "sales", f"({CLEAN_SALES})")
PROFIT_BY_CATEGORY = _group_totals_sql("category", "profit", f"({CLEAN_SALES})")

_TREND = """
    SELECT strftime(first_day, '%Y-%m') AS label, coalesce(sum(sales), 0) AS amount
    FROM (SELECT unnest(generate_series(date_trunc('month', min(order_date)),
                                        max(order_date), INTERVAL 1 MONTH)) AS first_day
          FROM charted)
    LEFT JOIN charted ON date_trunc('month', order_date) = first_day
    GROUP BY first_day"""
_SHARED_CHARTS = f"""
    SELECT 'sales_by_region', * FROM ({_group_totals_sql("region", "sales", "charted")})
    UNION ALL SELECT 'sales_by_category', * FROM ({_group_totals_sql("category", "sales", "charted")})
    UNION ALL SELECT 'correlation', col_a || ':' || col_b, correlation
              FROM ({_correlations_sql("charted")})"""

EDA_CHART_TABLES = f"""
    WITH charted AS ({CLEAN_SALES})
    SELECT 'monthly_sales_trend' AS chart, * FROM ({_TREND})
    UNION ALL SELECT 'profit_by_category', * FROM ({_group_totals_sql("category", "profit", "charted")})
    UNION ALL {_SHARED_CHARTS}"""

NOTEBOOK_EDA_REPORT = f"""
    WITH once AS ({distinct_orders_sql("raw_orders")}),
    charted AS (
        SELECT order_date, sales, quantity, {PERIOD_FIELDS},
               coalesce(region, {mode_sql("region", "once")}) AS region,
               coalesce(category, {mode_sql("category", "once")}) AS category,
               coalesce(profit, (SELECT median(profit) FROM once)) AS profit
        FROM once)
    SELECT 'monthly_sales' AS section, * FROM ({_TREND})
    UNION ALL SELECT 'missing', * FROM ({NULL_COUNTS})
    UNION ALL SELECT 'duplicates', 'rows', duplicate_rows FROM ({DUPLICATE_COUNT})
    UNION ALL {_SHARED_CHARTS}"""
