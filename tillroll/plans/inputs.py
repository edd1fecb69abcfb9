"""Input tables shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.bundle import ModelBundle, load_manifest, save_bundle
from tillroll.models.features import select_features
from tillroll.models.linear import LinearModel, fit_linear
from tillroll.models.splitting import Split, train_test_split
from tillroll.operators import cleaning
from tillroll.runtime.execution import run_in_parallel
from tillroll.sources.tables import read_table


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_ledger")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def clean_sales(spark: SparkSession, data_dir: str, details: bool = False) -> DataFrame:
    """Load and clean the export, keeping order IDs and product names only if `details` is set."""
    return cleaning.clean_sales(raw_orders(spark, data_dir), details)


def dated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_dated_sales(ledger(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_labelled_rows(ledger(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str, details: bool = True) -> Split:
    """Return the ledger's train/test split, shared by all random forest jobs.

    Without `details` the split is the same, but omits order IDs and dates, which no model uses.
    """
    detail_columns = ("order_id", "order_date")
    features_df = select_features(labelled_rows(spark, data_dir), *detail_columns)
    return train_test_split(features_df, without=() if details else detail_columns)


def linear_model_and_clean_sales(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel | None, DataFrame]:
    """Return a linear model fitted on the ledger, and unseen sales to evaluate it on."""
    model, clean_df = run_in_parallel(
        spark,
        [
            lambda: fit_linear(labelled_rows(spark, data_dir)),
            lambda: clean_sales(spark, data_dir),
        ],
    )
    return model, clean_df


def ensure_served_model(spark: SparkSession, data_dir: str, bundle_dir: str) -> bool:
    """Save the ledger's linear model unless a bundle is deployed. Return whether one now exists."""
    if load_manifest(spark, bundle_dir):
        return True
    model = fit_linear(labelled_rows(spark, data_dir))
    if model:
        save_bundle(spark, ModelBundle(model, model.encoder.levels), bundle_dir)
    return model is not None
