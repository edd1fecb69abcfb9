"""DuckDB reference query for unit price sigma clipping."""

UNIT_PRICE_CLIPPING = """
    WITH RECURSIVE remaining AS (
        SELECT product_name, sales::DOUBLE / quantity AS price, 0 AS step
        FROM order_ledger WHERE product_name IS NOT NULL AND sales > 0 AND quantity > 0
        UNION ALL
        SELECT product_name, price, step + 1
        FROM (SELECT *, abs(price - avg(price) OVER product)
                            > 3 * stddev_pop(price) OVER product + 0.005 AS outlying
              FROM remaining WINDOW product AS (PARTITION BY product_name))
        QUALIFY bool_or(outlying) OVER (PARTITION BY product_name) AND NOT outlying),
    steps AS (
        SELECT product_name, step, count(*) AS n, avg(price) AS mean FROM remaining GROUP BY ALL)
    SELECT product_name, max(n) AS row_count, max(n) - min(n) AS removed_rows, max(step) AS rounds,
           arg_max(mean, step) AS mean_price
    FROM steps GROUP BY product_name"""
