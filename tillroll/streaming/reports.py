"""Streaming queries that update reports incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import format_year_month, month_start
from tillroll.operators.coercion import coerce_orders
from tillroll.operators.dashboard import dashboard_figures, dashboard_totals
from tillroll.operators.ranking import top_k_per_group
from tillroll.operators.reports import TOP_PRODUCTS as LIST_LENGTH
from tillroll.operators.reports import (
    best_seller_sort_order,
    best_sellers,
    product_totals,
)
from tillroll.runtime.execution import create_small_dataframe, write_and_read
from tillroll.runtime.outputs import replace_table
from tillroll.schemas import RAW_ORDERS_SCHEMA
from tillroll.streaming.runner import StreamFolder
from tillroll.streaming.versions import build_version_changelog

# Candidate products tracked per region, so the ranking stays correct when returns reduce totals.
CONTENDERS = 200

DASHBOARD = """row_count bigint, total_sales double, total_profit double,
               average_order_value double, best_category string, best_region string"""
TOP_PRODUCTS = "region string, sales_rank int, product_name string, category string, total_sales double"
MONTHLY_REVENUE = "sales_month string, order_count bigint, monthly_revenue double"

# Retracting a version must reverse its amount exactly, so amounts are decimals. The rare amount
# that overflows this type is stored in `outsized` and counted by value until it is retracted.
_AMOUNT = "decimal(24,10)"
_RUNNING_TOTALS = (
    "month date, outsized double, order_count bigint, revenue decimal(38,10)"
)
_PRODUCT = ["region", "product_name", "category"]
_PRODUCT_TOTALS = (
    f"{' string, '.join(_PRODUCT)} string, total_sales decimal(38,2), as_of int"
)


def stream_dashboard(orders: DataFrame, folder: StreamFolder) -> DataFrame:
    """Maintain the home page metrics in the `dashboard` table and return it."""
    folder.publish(dashboard_totals(orders), "dashboard", dashboard_figures)
    metrics_df = folder.read("dashboard", DASHBOARD)
    if not metrics_df.inputFiles():
        return dashboard_figures(
            dashboard_totals(
                create_small_dataframe(folder.spark, [], RAW_ORDERS_SCHEMA)
            )
        )
    return metrics_df


def live_top_products(sales: DataFrame, folder: StreamFolder) -> DataFrame:
    """Maintain each region's best sellers in the `top_products` table and return it.

    The state store holds all product totals, and each micro-batch emits only the updated ones.
    These are ranked together with the previous batch's candidates. A `cutoff` row is an upper
    bound on the products outside the candidate set. Candidates are recomputed from the full log
    of totals only when product returns move a cutoff row into the published ranks.
    """

    def update_top_products(batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.selectExpr(
            *_PRODUCT, "CAST(total_sales AS decimal(38,2))", f"{batch_id} AS as_of"
        )
        updated_df = write_and_read(
            batch_totals, f"{folder.path}/totals/batch={batch_id}"
        )
        previous_df = folder.read(
            f"contenders/batch={batch_id - 1}", f"{_PRODUCT_TOTALS}, cutoff boolean"
        )
        latest_df = _get_latest_totals(
            previous_df.filter("NOT cutoff").drop("cutoff").union(updated_df)
        )
        candidates_path = f"{folder.path}/contenders/batch={batch_id}"
        candidates = write_and_read(
            _select_top_candidates(latest_df.union(previous_df.filter("cutoff"))),
            candidates_path,
        )
        if not candidates.filter(f"cutoff AND place <= {LIST_LENGTH}").isEmpty():
            all_totals = _get_latest_totals(folder.read("totals", _PRODUCT_TOTALS))
            candidates = write_and_read(
                _select_top_candidates(all_totals), candidates_path
            )
        top_products = best_sellers(candidates.filter("NOT cutoff"), ["region"])
        replace_table(top_products, f"{folder.path}/top_products")

    folder.run(
        product_totals(sales.filter("sales IS NOT NULL"), ["region"]),
        update_top_products,
        "update",
    )
    return folder.read("top_products", TOP_PRODUCTS)


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_PRODUCT).agg(
        F.expr("max_by(total_sales, as_of) AS total_sales"),
        F.expr("max(as_of) AS as_of"),
        F.expr("false AS cutoff"),
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return each region's top candidates, plus the next-ranked row flagged as a cutoff."""
    sort_order = [*best_seller_sort_order(), F.asc("cutoff")]
    ranked_df = top_k_per_group(
        candidates, ["region"], sort_order, CONTENDERS + 1, "place"
    )
    return ranked_df.withColumn("cutoff", F.expr(f"cutoff OR place > {CONTENDERS}"))


def live_monthly_revenue(feed: DataFrame, folder: StreamFolder) -> DataFrame:
    """Maintain the `monthly_revenue` table from each order's latest version and return it.

    The state store holds each order's versions, so each micro-batch emits only deltas. These are
    added to the previous batch's running totals.
    """

    def update_revenue(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.selectExpr("month", "outsized", "sign", "sign * amount")
        totals = (
            folder.read(f"totals/batch={batch_id - 1}", _RUNNING_TOTALS)
            .union(deltas)
            .groupBy("month", "outsized")
            .agg(
                F.expr("sum(order_count) AS order_count"),
                F.expr("sum(revenue) AS revenue"),
            )
            .filter("order_count > 0")
        )
        saved_totals = write_and_read(totals, f"{folder.path}/totals/batch={batch_id}")
        replace_table(
            _build_revenue_report(saved_totals), f"{folder.path}/monthly_revenue"
        )

    folder.run(
        build_version_changelog(_extract_revenue_versions(feed)),
        update_revenue,
        "update",
    )
    return folder.read("monthly_revenue", MONTHLY_REVENUE)


def _extract_revenue_versions(feed: DataFrame) -> DataFrame:
    typed_df = coerce_orders(feed, ["sales"])
    return typed_df.filter(
        "order_id IS NOT NULL AND order_date IS NOT NULL AND sales > 0"
    ).select(
        "order_id",
        "sent_at",
        "feed_id",
        month_start("order_date").alias("month"),
        F.expr(f"try_cast(sales AS {_AMOUNT}) AS amount"),
        F.expr("IF(amount IS NULL, sales, NULL) AS outsized"),
    )


def _build_revenue_report(totals: DataFrame) -> DataFrame:
    return totals.groupBy(format_year_month("month").alias("sales_month")).agg(
        F.expr("sum(order_count) AS order_count"),
        F.expr("""double(round(coalesce(sum(revenue), 0), 2))
               + coalesce(sum(outsized * order_count), 0) AS monthly_revenue"""),
    )
