"""KPIs for the dashboard home page.

The dashboard reads the raw export and includes every row with non-null sales and profit, even
duplicates, returns and undated rows. Its totals therefore differ from those of the clean table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import ticks_to_rounded_amount, to_ticks
from tillroll.operators.coercion import coerce_numeric

NO_GROUP = "N/A"
AMOUNT_KPIS = ("total_sales", "total_profit", "average_order_value")
KPIS = (*AMOUNT_KPIS, "best_category", "best_region")


def dashboard_totals(orders: DataFrame) -> DataFrame:
    """Aggregate row count, sales and profit (in ticks) by region and category. Supports streaming."""
    amounts_df = coerce_numeric(orders, ["sales", "profit"]).withColumns(
        {"sales": to_ticks("sales"), "profit": to_ticks("profit")}
    )
    # A `where` would be pushed down below the parsing, so every number would be parsed twice.
    filter_clause = "FILTER (WHERE sales IS NOT NULL AND profit IS NOT NULL)"
    totals = amounts_df.groupBy("region", "category").agg(
        F.expr(f"count(*) {filter_clause} AS row_count"),
        F.expr(f"sum(sales) {filter_clause} AS sales"),
        F.expr(f"sum(profit) {filter_clause} AS profit"),
    )
    return totals.filter("row_count > 0")


def _aggregate_by_dimension(totals: DataFrame) -> DataFrame:
    """Compute grand totals and the `best` non-null group for both `category` and `region`."""
    measures = ["row_count", "sales", "profit"]
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in measures]
    best_group = F.expr(
        "min(struct(-sales, name, sales)) FILTER (WHERE name IS NOT NULL) AS best"
    )
    unpivoted_df = totals.unpivot(measures, ["category", "region"], "dimension", "name")
    return (
        unpivoted_df.groupBy("dimension", "name")
        .agg(*sum_exprs)
        .groupBy("dimension")
        .agg(*sum_exprs, best_group)
    )


def best_groups(totals: DataFrame) -> DataFrame:
    """Return the category and the region with the highest sales, breaking ties by ascending name."""
    return (
        _aggregate_by_dimension(totals)
        .filter("best IS NOT NULL")
        .select(
            "dimension",
            F.expr("best.name AS level_name"),
            ticks_to_rounded_amount("best.sales").alias("total_sales"),
        )
    )


def dashboard_figures(totals: DataFrame) -> DataFrame:
    """Return exactly one row with `row_count` and the `KPIS`, using zeros and N/A for empty input."""

    def grand_total_expr(measure: str) -> str:
        return f"coalesce(max({measure}) FILTER (WHERE dimension = 'region'), 0)"

    def best_group_expr(dimension: str) -> str:
        name_expr = f"max(best.name) FILTER (WHERE dimension = '{dimension}')"
        return f"coalesce({name_expr}, '{NO_GROUP}') AS best_{dimension}"

    return _aggregate_by_dimension(totals).agg(
        F.expr(f"{grand_total_expr('row_count')} AS row_count"),
        ticks_to_rounded_amount(grand_total_expr("sales")).alias("total_sales"),
        ticks_to_rounded_amount(grand_total_expr("profit")).alias("total_profit"),
        ticks_to_rounded_amount(grand_total_expr("sales / row_count")).alias(
            "average_order_value"
        ),
        F.expr(best_group_expr("category")),
        F.expr(best_group_expr("region")),
    )


def dashboard_slices(ledger: DataFrame) -> DataFrame:
    """Compute dashboard totals for every combination of region, category and year filters."""
    dimensions = ["region", "category", "order_year"]
    # Pre-aggregate at the finest grain so the cube does not expand every input row eight times.
    subtotals_df = (
        ledger.filter("sales IS NOT NULL AND profit IS NOT NULL")
        .withColumn("order_year", F.year("order_date"))
        .groupBy(*dimensions)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(sales) AS sales"),
            F.expr("sum(profit) AS profit"),
        )
    )
    active_dimensions_sql = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    cube_df = subtotals_df.cube(*dimensions).agg(
        F.expr(f"concat_ws(',', {active_dimensions_sql}) AS in_use"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("double(sum(sales)) AS total_sales"),
        F.expr("double(sum(profit)) AS total_profit"),
    )
    return cube_df.selectExpr(
        "IF(in_use = '', 'all', in_use) AS grouped_by",
        "* EXCEPT (in_use)",
        "total_sales / row_count AS average_order_value",
    )
