"""Monthly series and seasonality.

Rows are aggregated by month before any window function runs, so each window partition has one
row per calendar month regardless of the product's order count.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.periods import month_start
from tillroll.runtime.execution import stage


def monthly_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` and `total_sales` for every month from a group's first to its last.

    Months without rows are filled with zeros. The total keeps the data type of `sum(sales)`.
    """
    monthly_totals = (
        sales.filter("order_date IS NOT NULL")
        .groupBy(*keys, month_start("order_date").alias("month"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("coalesce(sum(sales), 0) AS total_sales"),
        )
    )
    next_observed_month = F.lead("month").over(
        Window.partitionBy(*keys).orderBy("month")
    )
    month_range_expr = (
        "sequence(month, coalesce(following - 1, month), INTERVAL 1 MONTH)"
    )
    return (
        monthly_totals.withColumn("following", next_observed_month)
        .selectExpr("*", f"explode({month_range_expr}) AS month_start")
        .selectExpr(
            *keys,
            "month_start",
            "IF(month_start = month, row_count, 0) AS row_count",
            "IF(month_start = month, total_sales, 0) AS total_sales",
        )
    )


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Return the gap-filled monthly series of overall sales."""
    return monthly_series(sales).withColumn(
        "total_sales", F.expr("double(total_sales)")
    )


def product_monthly_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled monthly product sales with month-over-month and year-over-year changes."""
    over_clause = "OVER (PARTITION BY product_name ORDER BY month_start)"
    return monthly_series(
        sales.filter("product_name IS NOT NULL"), ["product_name"]
    ).selectExpr(
        "product_name",
        "month_start",
        "double(total_sales) AS total_sales",
        f"double(total_sales - lag(total_sales, 1) {over_clause}) AS month_change",
        f"double(total_sales - lag(total_sales, 12) {over_clause}) AS year_change",
    )


def seasonal_index(dated_sales: DataFrame) -> DataFrame:
    """Compute each category's mean sales by month of year, relative to its overall monthly mean.

    All categories are measured over the dataset's full date range; empty months count as 0.
    """
    totals = stage(
        dated_sales.groupBy("category", "order_month").agg(
            F.expr("double(sum(sales)) AS sales"),
            F.expr("min(order_year) * 12 + order_month - 1 AS first_month"),
            F.expr("max(order_year) * 12 + order_month AS end_month"),
        )
    )
    bounds = totals.selectExpr(
        "coalesce(min(first_month), 0)", "coalesce(max(end_month), 0)"
    ).first()
    month_counts = Counter(month % 12 + 1 for month in range(*bounds))
    stack_args = ", ".join(f"{month}, {month_counts[month]}" for month in range(1, 13))
    return (
        totals.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(order_month, sales))) AS by_month"
            ),
            F.expr(f"try_divide(sum(sales), {month_counts.total()}) AS mean_month"),
        )
        .selectExpr("*", f"stack(12, {stack_args}) AS (order_month, month_count)")
        .filter("month_count > 0")
        .withColumn(
            "mean_sales", F.expr("coalesce(by_month[order_month], 0) / month_count")
        )
        .selectExpr(
            "* EXCEPT (by_month, mean_month)", "mean_sales / mean_month AS season_index"
        )
    )
