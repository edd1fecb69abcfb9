"""Training pipeline and promotion of retrained models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.models.bundle import ModelBundle, SalesModel, load_bundle, save_bundle
from tillroll.models.cells import collect_levels
from tillroll.models.features import CATEGORICAL_FEATURES
from tillroll.models.forest import MAX_DEPTH, TREES, ForestModel
from tillroll.models.metrics import compare_predictions, round_metrics
from tillroll.models.selection import (
    COMPARISON_SCHEMA,
    ModelScore,
    select_best_model,
    top_feature_importances,
)
from tillroll.operators.charts import STANDARD_CHARTS, standard_charts
from tillroll.runtime import storage
from tillroll.runtime.execution import run_in_parallel, create_small_dataframe
from tillroll.runtime.outputs import write_tables

log = logging.getLogger(__name__)

# Maps column names to their headers in the metrics CSV.
METRICS_HEADER = {"model": "Model", "rmse": "RMSE", "mae": "MAE", "r2": "R2 Score"}

PROMOTION_SCHEMA = """candidate string, train_rows bigint, test_rows bigint,
               rmse double, mae double, r2 double, is_served boolean"""


def train(
    clean_df: DataFrame, output_dir: str, trees: int = TREES, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Write chart data for the clean sales, compare both models and deploy the better one.

    Overwrites `charts`, `metrics`, `importances` (for a forest) and finally `bundle` under
    `output_dir`. Returns the model comparison, which is empty if there are too few rows to fit.
    """
    spark = clean_df.sparkSession
    (best_model, scores), levels, _ = run_in_parallel(
        spark,
        [
            lambda: select_best_model(clean_df, trees, max_depth),
            lambda: get_categorical_levels(clean_df),
            lambda: write_tables(
                spark, standard_charts(clean_df), f"{output_dir}/charts"
            ),
        ],
    )
    _write_metrics(spark, scores, f"{output_dir}/metrics")
    _write_importances(spark, best_model, f"{output_dir}/importances")
    if best_model:
        bundle = ModelBundle(best_model, levels, [score._asdict() for score in scores])
        save_bundle(spark, bundle, f"{output_dir}/bundle")
    return create_small_dataframe(spark, scores, COMPARISON_SCHEMA)


def chart_folders(output_dir: str) -> dict[str, str]:
    """Map each chart name to the directory where `train` writes its table."""
    standard_dirs = {name: f"{output_dir}/charts/{name}" for name in STANDARD_CHARTS}
    return standard_dirs | {"feature_importance": f"{output_dir}/importances"}


def get_categorical_levels(sales: DataFrame) -> dict[str, list[str]]:
    """Return the sorted distinct regions and categories of all rows, including the holdout set."""
    levels_df = (
        sales.unpivot([], list(CATEGORICAL_FEATURES), "name", "level")
        .dropna()
        .distinct()
    )
    levels = sorted(collect_levels(levels_df))
    return {
        name: [row.level for row in levels if row.name == name]
        for name in CATEGORICAL_FEATURES
    }


def _write_metrics(spark: SparkSession, scores: list[ModelScore], path: str) -> None:
    metrics_df = create_small_dataframe(spark, scores, COMPARISON_SCHEMA).select(
        *METRICS_HEADER
    )
    metrics_df.toDF(*METRICS_HEADER.values()).coalesce(1).write.csv(
        path, "overwrite", header=True
    )


def _write_importances(
    spark: SparkSession, best_model: SalesModel | None, path: str
) -> None:
    """Write a forest's feature importances. For other models, only clear any stale output."""
    if isinstance(best_model, ForestModel) or storage.exists(spark, path):
        top_feature_importances(spark, best_model).coalesce(1).write.parquet(
            path, "overwrite"
        )


def promote_if_better(
    current: ModelBundle, retrained: SalesModel, test_df: DataFrame, bundle_dir: str
) -> DataFrame:
    """Promote `retrained` if its RMSE on `test_df` is at least one cent below that of `current`.

    If `bundle_dir` has no bundle yet, `current` is deployed first. A model deployed by an earlier
    run is replaced only if it is also outperformed. Returns the comparison of the two candidates,
    which is empty if there are no test rows.
    """
    spark = test_df.sparkSession
    deployed = load_bundle(spark, bundle_dir)
    if deployed is None:
        save_bundle(spark, deployed := current, bundle_dir)
    candidates = {"current": current.model, "retrained": retrained}
    all_models = candidates | {"in_service": deployed.model}
    for name, model in all_models.items():
        test_df = model.transform(test_df, name)
    metrics_df = round_metrics(
        compare_predictions(test_df, list(all_models), "candidate")
    )
    metrics = {row.candidate: row for row in metrics_df.collect()}
    if not metrics:
        return create_small_dataframe(spark, [], PROMOTION_SCHEMA)

    best_name = min(candidates, key=lambda name: metrics[name].rmse)
    scores = {
        name: ModelScore(
            model.name, model.train_rows, *metrics[name][1:], name == best_name
        )
        for name, model in candidates.items()
    }
    if metrics["in_service"].rmse < metrics[best_name].rmse:
        log.warning(
            "The model in %s beats both candidates and stays in service.", bundle_dir
        )
    elif (
        best_name == "retrained"
        and metrics[best_name].rmse < metrics["in_service"].rmse
    ):
        bundle = ModelBundle(
            retrained, retrained.encoder.levels, [scores[best_name]._asdict()]
        )
        save_bundle(spark, bundle, bundle_dir)
    return create_small_dataframe(
        spark, [(name, *score[1:]) for name, score in scores.items()], PROMOTION_SCHEMA
    )
