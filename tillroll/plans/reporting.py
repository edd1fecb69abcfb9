"""Business reports and dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.forest import ForestModel
from tillroll.models.linear import LinearModel
from tillroll.models.training import train
from tillroll.operators import dashboard, reports, trends
from tillroll.operators.cleaning import clean_sales
from tillroll.plans import inputs
from tillroll.runtime.execution import releasing_stages
from tillroll.runtime.outputs import resolve_output_folder, write_tables
from tillroll.sources.exports import read_orders_or_empty
from tillroll.sources.home_page import publish_kpis, publish_home_page
from tillroll.sources.tables import table_path


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ledger's categories by total sales."""
    return reports.sales_ranking(inputs.ledger(spark, data_dir), "category")


def region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ledger's regions by total sales."""
    return reports.sales_ranking(inputs.ledger(spark, data_dir), "region")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's revenue for each month that has orders."""
    return reports.monthly_revenue(inputs.ledger(spark, data_dir))


def avg_profit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ledger's categories by mean profit per row."""
    return reports.avg_profit_by_category(inputs.ledger(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's five best-selling products."""
    return reports.top_products(inputs.ledger(spark, data_dir))


@releasing_stages()
def sql_report_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the five business reports in one ledger scan and write each to a folder named after it."""
    reports_by_name = reports.build_reports(inputs.ledger(spark, data_dir))
    return reports.union_reports(
        write_tables(spark, reports_by_name, resolve_output_folder(spark, output_dir))
    )


def top_products_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each region and month."""
    return reports.top_products_by_region_month(inputs.ledger(spark, data_dir))


def product_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, profit, margin and losses overall and by category, sub-category and product."""
    return reports.product_profit_rollup(inputs.ledger(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ledger sales from the first order to the last, zero-filling empty months."""
    return trends.monthly_sales_trend(inputs.ledger(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's monthly sales with month-over-month and year-over-year changes."""
    return trends.product_monthly_trend(inputs.ledger(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal index by calendar month, where 1 is its monthly average."""
    return trends.seasonal_index(inputs.dated_sales(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted regions and categories in the cleaned sales, for the prediction form's menus."""
    return reports.dimension_values(inputs.clean_sales(spark, data_dir))


def best_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's best-selling category and region with their total sales."""
    return dashboard.best_groups(
        dashboard.dashboard_totals(inputs.raw_orders(spark, data_dir))
    )


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Publish the home page KPIs and the served model's metadata to `dashboard`; return the KPIs.

    The model bundle is read from `bundle_dir`, which defaults to the path training writes to
    under `output_dir`.
    """
    output_path = resolve_output_folder(spark, output_dir)
    orders_df = read_orders_or_empty(spark, table_path(data_dir, "raw_orders"))
    home_page_df = publish_kpis(
        orders_df, bundle_dir or f"{output_path}/bundle", output_path
    )
    return home_page_df.select(*dashboard.KPIS)


@releasing_stages()
def home_page_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full home page record to `untrained` and, after training, to `trained`.

    If there are too few clean rows to train on, only the untrained record is published.
    """
    output_path = resolve_output_folder(spark, output_dir)
    orders_df = read_orders_or_empty(spark, table_path(data_dir, "raw_orders"))
    clean_df = clean_sales(orders_df, details=False)

    def publish(stage: str) -> DataFrame:
        metric_exprs = [
            f"get(filter(metrics, m -> m.model = '{model_cls.name}'), 0).{metric} AS {prefix}_{metric}"
            for prefix, model_cls in {
                "linear": LinearModel,
                "forest": ForestModel,
            }.items()
            for metric in ("rmse", "mae", "r2")
        ]
        home_page_df = publish_home_page(
            orders_df, f"{output_path}/{stage}", f"{output_path}/{stage}", clean_df
        )
        return home_page_df.selectExpr(
            f"'{stage}' AS stage",
            *dashboard.KPIS,
            "regions",
            "categories",
            "charts.name AS charts",
            "slice(charts.row_count, 1, size(charts) - 1) AS chart_rows",
            "element_at(charts.row_count, -1) AS importance_rows",
            "model_name",
            *metric_exprs,
        )

    untrained_df = publish("untrained")
    if train(clean_df, f"{output_path}/trained").isEmpty():
        return untrained_df
    return untrained_df.union(publish("trained"))


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the ledger's dashboard totals over region, category and year."""
    return dashboard.dashboard_slices(inputs.ledger(spark, data_dir))
