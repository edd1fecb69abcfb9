"""Publish the JSON record that the web front end uses to render the home page."""

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import format_currency
from tillroll.models.bundle import load_manifest
from tillroll.models.training import chart_folders, get_categorical_levels
from tillroll.operators.cleaning import clean_sales
from tillroll.operators.dashboard import (
    AMOUNT_KPIS,
    dashboard_figures,
    dashboard_totals,
)
from tillroll.runtime import storage
from tillroll.runtime.execution import run_in_parallel, releasing_stages
from tillroll.runtime.outputs import replace_table

NOT_TRAINED = "Model not trained"

_FACT_TYPES = {
    "model_name": "string",
    "metrics": "array<struct<model: string, rmse: double, mae: double, r2: double>>",
    "regions": "array<string>",
    "categories": "array<string>",
    "charts": "array<struct<name: string, path: string, row_count: bigint>>",
}


def publish_kpis(orders: DataFrame, bundle_dir: str, output_dir: str) -> DataFrame:
    """Write the KPIs and the served model's metadata to `<output_dir>/dashboard` and return them.

    This subset of the home page needs only a single scan of the export.
    """
    metadata = _load_model_metadata(orders.sparkSession, bundle_dir)
    return _publish(orders, metadata, f"{output_dir}/dashboard")


@releasing_stages()
def publish_home_page(
    orders: DataFrame, run_dir: str, output_dir: str, clean: DataFrame | None = None
) -> DataFrame:
    """Write the full home page record to `<output_dir>/home_page` and read it back.

    The record contains the KPIs, model metadata, dropdown options and chart table paths of the
    training run in `run_dir`, which is never modified. If no model has been trained, the dropdown
    options come from the cleaned export; pass it as `clean` to avoid recomputing it.
    """
    spark = orders.sparkSession
    metadata = _load_model_metadata(spark, f"{run_dir}/bundle")
    if metadata["model_name"] == NOT_TRAINED:
        sales = clean_sales(orders, details=False) if clean is None else clean
        metadata |= _dropdown_options(get_categorical_levels(sales))
    chart_jobs = [
        partial(_chart_metadata, spark, *chart)
        for chart in chart_folders(run_dir).items()
    ]
    metadata["charts"] = run_in_parallel(spark, chart_jobs)
    return _publish(orders, metadata, f"{output_dir}/home_page")


def _load_model_metadata(spark: SparkSession, bundle_dir: str) -> dict:
    manifest = load_manifest(spark, bundle_dir) or {"model_name": NOT_TRAINED}
    options = _dropdown_options(manifest.get("levels", {}))
    return {
        "model_name": manifest["model_name"],
        "metrics": manifest.get("metrics", []),
        **options,
    }


def _dropdown_options(levels: dict[str, list[str]]) -> dict:
    return {
        "regions": levels.get("region", []),
        "categories": levels.get("category", []),
    }


def _chart_metadata(spark: SparkSession, name: str, folder: str) -> dict:
    if not storage.exists(spark, folder):
        return {"name": name, "path": None, "row_count": 0}
    row_count = spark.read.schema("label string").parquet(folder).count()
    return {
        "name": name,
        "path": storage.absolute_path(spark, folder),
        "row_count": row_count,
    }


def _publish(orders: DataFrame, metadata: dict, path: str) -> DataFrame:
    extra_columns = {f"{name}_text": format_currency(name) for name in AMOUNT_KPIS}
    metadata_schema = ", ".join(f"{name} {_FACT_TYPES[name]}" for name in metadata)
    extra_columns["facts"] = F.from_json(F.lit(json.dumps(metadata)), metadata_schema)
    kpis = dashboard_figures(dashboard_totals(orders))
    page_df = kpis.withColumns(extra_columns).selectExpr("* EXCEPT (facts)", "facts.*")
    replace_table(page_df, path, "json")
    return orders.sparkSession.read.schema(page_df.schema).json(
        path, recursiveFileLookup=True
    )
