"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tillroll.plans.inputs_sql import (
    VALIDATED_REQUESTS,
    LABELLED_ROWS,
    ORDER_FIELDS,
    PERIOD_FIELDS,
    distinct_orders_sql,
    to_decimal_sql,
    filled,
    typed_orders_sql,
)
from tillroll.plans.loading_sql import CSV_SCAN, LATEST_MESSAGES
from tillroll.plans.reporting_sql import BEST_FIRST, COUNTED_DASHBOARD

STREAM_CSV_INGEST = f"""
    WITH records AS ({CSV_SCAN})
    SELECT *, {PERIOD_FIELDS} FROM ({distinct_orders_sql("records")})
    WHERE order_date IS NOT NULL AND sales IS NOT NULL"""

STREAM_CLEAN_ORDERS = f"""
    WITH labelled AS ({LABELLED_ROWS}),
    messages AS ({typed_orders_sql("(SELECT DISTINCT * FROM order_feed)")})
    SELECT feed_id, {ORDER_FIELDS}, {PERIOD_FIELDS} FROM ({filled("messages", "labelled")})
    WHERE order_date IS NOT NULL AND sales > 0 AND quantity > 0"""

STREAM_LEDGER_UPSERT = LATEST_MESSAGES

STREAM_MONTHLY_REVENUE = f"""
    SELECT strftime(order_date, '%Y-%m') AS sales_month, count(*) AS order_count,
           round(sum({to_decimal_sql("sales")}), 2)::DOUBLE AS monthly_revenue
    FROM (SELECT * FROM ({typed_orders_sql("order_feed")})
          WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, feed_id DESC) = 1)
    GROUP BY sales_month"""

STREAM_DASHBOARD_SUMMARY = COUNTED_DASHBOARD

STREAM_TOP_PRODUCTS = f"""
    SELECT region, (row_number() OVER (PARTITION BY region {BEST_FIRST}))::INT AS sales_rank,
           product_name, category, sum(sales)::DOUBLE AS total_sales
    FROM order_ledger WHERE sales IS NOT NULL
    GROUP BY region, product_name, category QUALIFY sales_rank <= 5"""

STREAM_REQUEST_HEALTH = f"""
    SELECT requested_at::DATE AS request_day, hour(requested_at)::INT AS request_hour,
           count(*) AS request_count, sum(deliveries - 1)::BIGINT AS retry_count,
           count(*) FILTER (WHERE status = 'ok') AS ok_count,
           count(*) FILTER (WHERE status = 'missing_field') AS missing_field_count,
           count(*) FILTER (WHERE status = 'not_numeric') AS not_numeric_count
    FROM ({VALIDATED_REQUESTS})
    JOIN (SELECT request_id, count(*) AS deliveries FROM score_requests GROUP BY 1)
        USING (request_id)
    GROUP BY request_day, request_hour"""
