"""DuckDB reference queries for the reporting jobs."""

from itertools import combinations

from tillroll.plans.cleaning_sql import CLEAN_SALES
from tillroll.plans.inputs_sql import (
    LABELLED_ROWS,
    to_decimal_sql,
    round_half_even_sql,
    typed_orders_sql,
)


def _sales_ranking_sql(key: str) -> str:
    return f"""SELECT {key}, sum(sales)::DOUBLE AS total_sales,
                      (rank() OVER (ORDER BY sum(sales) DESC NULLS LAST))::INT AS sales_rank
               FROM order_ledger GROUP BY {key}"""


TOP_CATEGORIES = _sales_ranking_sql("category")
REGION_SALES = _sales_ranking_sql("region")

MONTHLY_REVENUE = """
    SELECT strftime(order_date, '%Y-%m') AS sales_month, sum(sales)::DOUBLE AS monthly_revenue,
           (row_number() OVER (ORDER BY sales_month NULLS FIRST))::INT AS month_no
    FROM order_ledger GROUP BY sales_month"""

AVG_PROFIT_BY_CATEGORY = """
    WITH sums AS (
        SELECT category, (sum(profit) * 100)::HUGEINT AS cents, nullif(count(profit), 0) AS n
        FROM order_ledger GROUP BY category)
    SELECT category, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS average_profit,
           (rank() OVER (ORDER BY average_profit DESC NULLS LAST))::INT AS profit_rank
    FROM sums"""

BEST_FIRST = "ORDER BY sum(sales) DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST"

TOP_PRODUCTS = f"""
    SELECT (row_number() OVER ({BEST_FIRST}))::INT AS sales_rank,
           product_name, category, sum(sales)::DOUBLE AS total_sales
    FROM order_ledger GROUP BY product_name, category QUALIFY sales_rank <= 5"""

SQL_REPORT_PACK = f"""
    SELECT 'top_products' AS report, product_name AS label, category AS product_category,
           total_sales AS amount, sales_rank AS row_rank FROM ({TOP_PRODUCTS})
    UNION ALL SELECT 'top_categories', category, NULL, total_sales, sales_rank
              FROM ({TOP_CATEGORIES})
    UNION ALL SELECT 'region_sales', region, NULL, total_sales, sales_rank FROM ({REGION_SALES})
    UNION ALL SELECT 'monthly_revenue', sales_month, NULL, monthly_revenue, month_no
              FROM ({MONTHLY_REVENUE})
    UNION ALL SELECT 'avg_profit_by_category', category, NULL, average_profit, profit_rank
              FROM ({AVG_PROFIT_BY_CATEGORY})"""

TOP_PRODUCTS_BY_REGION_MONTH = f"""
    SELECT region, strftime(order_date, '%Y-%m') AS sales_month,
           (row_number() OVER (PARTITION BY region, sales_month {BEST_FIRST}))::INT AS sales_rank,
           product_name, category, sum(sales)::DOUBLE AS total_sales
    FROM order_ledger WHERE order_date IS NOT NULL AND sales IS NOT NULL
    GROUP BY region, sales_month, product_name, category QUALIFY sales_rank <= 5"""

PRODUCT_PROFIT_ROLLUP = """
    SELECT (3 - grouping(category) - grouping(sub_category) - grouping(product_name))::INT AS depth,
           category, sub_category, product_name, count(*) AS row_count,
           count(*) FILTER (WHERE profit < 0) AS loss_rows,
           sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
           IF(total_sales > 0, total_profit / total_sales, NULL) AS margin
    FROM order_ledger WHERE sales IS NOT NULL AND profit IS NOT NULL
    GROUP BY ROLLUP (category, sub_category, product_name) HAVING count(*) > 0"""

_MONTHS = """unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                    INTERVAL 1 MONTH))::DATE AS month_start"""

MONTHLY_SALES_TREND = f"""
    SELECT month_start, count(order_date) AS row_count,
           coalesce(sum(sales), 0)::DOUBLE AS total_sales
    FROM (SELECT {_MONTHS} FROM order_ledger)
    LEFT JOIN order_ledger ON date_trunc('month', order_date) = month_start
    GROUP BY month_start"""

PRODUCT_MONTHLY_TREND = f"""
    WITH series AS (
        SELECT m.product_name, month_start, coalesce(sum(sales), 0) AS total
        FROM (SELECT product_name, {_MONTHS} FROM order_ledger
              WHERE product_name IS NOT NULL GROUP BY product_name) m
        LEFT JOIN order_ledger l
            ON l.product_name = m.product_name AND date_trunc('month', order_date) = month_start
        GROUP BY ALL)
    SELECT s.product_name, s.month_start, s.total::DOUBLE AS total_sales,
           (s.total - m.total)::DOUBLE AS month_change, (s.total - y.total)::DOUBLE AS year_change
    FROM series s
    LEFT JOIN series m
        ON m.product_name = s.product_name AND m.month_start + INTERVAL 1 MONTH = s.month_start
    LEFT JOIN series y
        ON y.product_name = s.product_name AND y.month_start + INTERVAL 1 YEAR = s.month_start"""

SEASONAL_INDEX = f"""
    WITH labelled AS ({LABELLED_ROWS}),
    span AS (SELECT {_MONTHS} FROM labelled),
    series AS (
        SELECT c.category, month_start,
               (SELECT coalesce(sum(sales), 0) FROM labelled l
                WHERE l.category = c.category AND date_trunc('month', order_date) = month_start)
                   AS total
        FROM (SELECT DISTINCT category, unnest((SELECT list(month_start) FROM span)) AS month_start
              FROM (SELECT DISTINCT category FROM labelled WHERE category IS NOT NULL)) c)
    SELECT category, month(month_start)::INT AS order_month, count(*)::INT AS month_count,
           avg(total) AS mean_sales,
           mean_sales / (SELECT avg(total) FROM series a WHERE a.category = s.category)
               AS season_index
    FROM series s GROUP BY category, order_month"""

DIMENSION_VALUES = f"""
    WITH clean AS ({CLEAN_SALES})
    SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY level_name))::INT AS level_no
    FROM (SELECT 'region' AS dimension, region AS level_name FROM clean
          UNION SELECT 'category', category FROM clean)
    WHERE level_name IS NOT NULL"""

_DASHBOARD_ROWS = f"""
    WITH counted AS (
        SELECT region, category, {to_decimal_sql("sales")} AS sales, {to_decimal_sql("profit")} AS profit
        FROM ({typed_orders_sql("raw_orders")}) WHERE sales IS NOT NULL AND profit IS NOT NULL)"""


def _best_group_sql(key: str) -> str:
    return f"""(SELECT '{key}' AS dimension, {key} AS level_name,
                       {round_half_even_sql("sum(sales)")} AS total_sales
                FROM counted WHERE {key} IS NOT NULL
                GROUP BY {key} ORDER BY sum(sales) DESC, {key} LIMIT 1)"""


BEST_GROUP = f"{_DASHBOARD_ROWS} {_best_group_sql('category')} UNION ALL {_best_group_sql('region')}"

COUNTED_DASHBOARD = f"""{_DASHBOARD_ROWS}
    SELECT count(*) AS row_count,
           coalesce({round_half_even_sql("sum(sales)")}, 0) AS total_sales,
           coalesce({round_half_even_sql("sum(profit)")}, 0) AS total_profit,
           coalesce({round_half_even_sql("sum(sales)", "nullif(count(*), 0)")}, 0) AS average_order_value,
           coalesce((SELECT level_name FROM {_best_group_sql("category")}), 'N/A') AS best_category,
           coalesce((SELECT level_name FROM {_best_group_sql("region")}), 'N/A') AS best_region
    FROM counted"""

DASHBOARD_SUMMARY = f"SELECT * EXCLUDE (row_count) FROM ({COUNTED_DASHBOARD})"

_SLICES = " UNION ALL BY NAME ".join(
    f"""SELECT '{",".join(grouping_set) or "all"}' AS grouped_by, {", ".join([*grouping_set, ""])}
               count(*) AS row_count, sum(sales)::DOUBLE AS total_sales,
               sum(profit)::DOUBLE AS total_profit, avg(sales) AS average_order_value
        FROM complete GROUP BY ALL HAVING count(*) > 0"""
    for size in (3, 2, 1, 0)
    for grouping_set in combinations(["region", "category", "order_year"], size)
)
DASHBOARD_SLICES = f"""
    WITH complete AS (
        SELECT region, category, year(order_date)::INT AS order_year, sales, profit
        FROM order_ledger WHERE sales IS NOT NULL AND profit IS NOT NULL)
    {_SLICES}"""
