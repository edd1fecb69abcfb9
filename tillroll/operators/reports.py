"""Business reports built from the reporting table.

Amounts are summed in their source type, which is exact for the ledger's decimals, and are cast to
double only after ranking. Null keys form their own group.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.periods import format_year_month, month_start
from tillroll.operators.ranking import top_k, top_k_per_group, with_rank
from tillroll.runtime.execution import run_in_parallel, stage

TOP_PRODUCTS = 5

# Maps each report to its label, product category, amount and rank expressions.
REPORT_LAYOUTS = {
    "top_categories": ("category", "string(NULL)", "total_sales", "sales_rank"),
    "monthly_revenue": ("sales_month", "string(NULL)", "monthly_revenue", "month_no"),
    "region_sales": ("region", "string(NULL)", "total_sales", "sales_rank"),
    "avg_profit_by_category": (
        "category",
        "string(NULL)",
        "average_profit",
        "profit_rank",
    ),
    "top_products": ("product_name", "category", "total_sales", "sales_rank"),
}


def sales_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `total_sales` for each group, rounded to two decimal places."""
    return sales.groupBy(*keys).agg(F.expr("round(sum(sales), 2) AS total_sales"))


def sales_ranking(sales: DataFrame, key: str) -> DataFrame:
    """Rank the values of `key` by total sales."""
    ranked = with_rank(
        sales_totals(sales, [key]), "total_sales", "sales_rank", descending=True
    )
    return ranked.selectExpr(key, "double(total_sales) AS total_sales", "sales_rank")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue for each month with data, numbered chronologically with null dates first."""
    totals = sales_totals(
        sales.withColumn("month", month_start("order_date")), ["month"]
    )
    # The unpartitioned window is safe because there is only one row per month.
    return totals.select(
        format_year_month("month").alias("sales_month"),
        F.expr("double(total_sales) AS monthly_revenue"),
        F.row_number().over(Window.orderBy("month")).alias("month_no"),
    )


def avg_profit_by_category(sales: DataFrame) -> DataFrame:
    """Rank categories by average profit per row, ignoring null profits."""
    return _rank_by_avg_profit(
        sales.selectExpr("*", "int(profit IS NOT NULL) AS profit_rows")
    )


def _rank_by_avg_profit(subtotals: DataFrame) -> DataFrame:
    # Spark's decimal `avg` rounds to six places first, and double rounding can be off by a cent.
    avg_profit = F.expr(
        "round(try_divide(sum(profit), sum(profit_rows)), 2) AS average_profit"
    )
    category_averages = subtotals.groupBy("category").agg(avg_profit)
    ranked = with_rank(
        category_averages, "average_profit", "profit_rank", descending=True
    )
    return ranked.selectExpr(
        "category", "double(average_profit) AS average_profit", "profit_rank"
    )


def product_totals(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum sales per product within `keys`. A product in several categories gets a row for each."""
    return sales_totals(sales, [*keys, "product_name", "category"])


def best_seller_sort_order() -> list[Column]:
    """Return the sort order used to rank `product_totals` as best sellers."""
    return [F.desc("total_sales"), F.asc("product_name"), F.asc("category")]


def best_sellers(
    totals: DataFrame, keys: Sequence[str] = (), k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `k` rows of `product_totals`, overall or within each group of `keys`."""
    if keys:
        top_rows = top_k_per_group(
            totals, keys, best_seller_sort_order(), k, "sales_rank"
        )
    else:
        top_rows = top_k(totals, best_seller_sort_order(), k, "sales_rank")
    return top_rows.selectExpr(
        *keys,
        "sales_rank",
        "product_name",
        "category",
        "double(total_sales) AS total_sales",
    )


def top_products(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the `k` best-selling products."""
    return best_sellers(product_totals(sales), k=k)


def top_products_by_region_month(sales: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the `k` best-selling products for each region and month."""
    keys = ["region", "sales_month"]
    valid_sales = sales.filter("order_date IS NOT NULL AND sales IS NOT NULL")
    totals = product_totals(
        valid_sales.withColumn("sales_month", month_start("order_date")), keys
    )
    return best_sellers(totals, keys, k).withColumn(
        "sales_month", format_year_month("sales_month")
    )


def build_reports(sales: DataFrame) -> dict[str, DataFrame]:
    """Build all five reports from one scan, so they stay consistent during a concurrent load."""
    month_keys = ["order_date", "region"]
    product_keys = ["product_name", "category"]
    subtotals = stage(
        sales.withColumn("order_date", month_start("order_date"))
        .groupingSets([month_keys, product_keys], *month_keys, *product_keys)
        .agg(
            F.expr("grouping(region) = 1 AS is_product"),
            F.expr("sum(sales) AS sales"),
            F.expr("sum(profit) AS profit"),
            F.expr("count(profit) AS profit_rows"),
        )
    )
    month_subtotals = subtotals.filter("NOT is_product")
    product_subtotals = subtotals.filter("is_product")
    builders = {
        "top_categories": partial(sales_ranking, product_subtotals, "category"),
        "monthly_revenue": partial(monthly_revenue, month_subtotals),
        "region_sales": partial(sales_ranking, month_subtotals, "region"),
        "avg_profit_by_category": partial(_rank_by_avg_profit, product_subtotals),
        "top_products": partial(top_products, product_subtotals),
    }
    return dict(zip(builders, run_in_parallel(sales.sparkSession, builders.values())))


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports into one DataFrame with a common schema."""
    report_dfs = [
        reports[name].selectExpr(f"'{name}'", *REPORT_LAYOUTS[name]) for name in reports
    ]
    combined = reduce(DataFrame.union, report_dfs)
    return combined.toDF("report", "label", "product_category", "amount", "row_rank")


def product_profit_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up sales, profit and loss-making row counts at each level of the product hierarchy."""
    hierarchy = ["category", "sub_category", "product_name"]
    # Pre-aggregate by product so the rollup does not expand every input row four times.
    product_subtotals = (
        ledger.filter("sales IS NOT NULL AND profit IS NOT NULL")
        .groupBy(*hierarchy)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(profit < 0) AS loss_rows"),
            F.expr("sum(sales) AS sales"),
            F.expr("sum(profit) AS profit"),
        )
    )
    rollup_totals = product_subtotals.rollup(*hierarchy).agg(
        F.expr(f"{len(hierarchy)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(loss_rows) AS loss_rows"),
        F.expr("double(sum(sales)) AS total_sales"),
        F.expr("double(sum(profit)) AS total_profit"),
    )
    margin_expr = "IF(total_sales > 0, total_profit / total_sales, NULL) AS margin"
    return rollup_totals.selectExpr("depth", "* EXCEPT (depth)", margin_expr)


def dimension_values(
    sales: DataFrame, dimensions: Sequence[str] = ("region", "category")
) -> DataFrame:
    """Return the distinct non-null values of each dimension, numbered in code point order."""

    def rank_levels(dimension: str) -> DataFrame:
        levels = sales.selectExpr(
            f"'{dimension}' AS dimension", f"{dimension} AS level_name"
        ).dropna()
        return with_rank(levels.distinct(), "level_name", "level_no")

    level_dfs = run_in_parallel(
        sales.sparkSession, [partial(rank_levels, name) for name in dimensions]
    )
    return reduce(DataFrame.union, level_dfs)
