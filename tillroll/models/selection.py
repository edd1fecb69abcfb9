"""Model evaluation: holdout selection, cross-validation, tuning, backtesting and ablation."""

from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.models.bundle import SalesModel
from tillroll.models.features import (
    FEATURE_COLUMNS,
    TrainingSets,
    fit_encoder,
    select_features,
)
from tillroll.models.forest import (
    MAX_DEPTH,
    MIN_ROWS,
    TREES,
    ForestModel,
    fit_forest,
    fit_forests,
)
from tillroll.models.linear import (
    LinearModel,
    NormalEquations,
    fit_linear,
    build_normal_equations,
)
from tillroll.models.metrics import (
    compare_predictions,
    compute_regression_metrics,
    round_metrics,
)
from tillroll.models.splitting import FOLDS, Split, assign_folds, train_test_split
from tillroll.runtime.execution import (
    collect_at_most,
    run_in_parallel,
    create_small_dataframe,
)

TOP_IMPORTANCES = 10
TREE_COUNT_GRID = (50, 150)
DEPTH_GRID = (4, 7, 10)
MAX_YEARS = 9_999
# Overlap one fold's preparation or scoring with another's training. Each holds a forest in memory.
MAX_CONCURRENT_FOLDS = 2

_METRICS_SCHEMA = "test_rows bigint, rmse double, mae double, r2 double"
COMPARISON_SCHEMA = (
    f"model string, train_rows bigint, {_METRICS_SCHEMA}, is_best boolean"
)
FOLD_RESULTS_SCHEMA = f"model string, fold int, {_METRICS_SCHEMA}, is_best boolean"
TUNING_RESULTS_SCHEMA = (
    f"tree_count int, max_depth int, {_METRICS_SCHEMA}, is_best boolean"
)
BACKTEST_RESULTS_SCHEMA = f"test_year int, train_rows bigint, {_METRICS_SCHEMA}"
ABLATION_RESULTS_SCHEMA = f"left_out string, {_METRICS_SCHEMA}, rmse_ratio double"
IMPORTANCES_SCHEMA = "importance_rank int, feature string, importance double"


class ModelScore(NamedTuple):
    """Evaluation results for one model, matching `COMPARISON_SCHEMA`."""

    model: str
    train_rows: int
    test_rows: int
    rmse: float
    mae: float
    r2: float | None
    is_best: bool


def evaluate_models(models: Sequence[SalesModel], test_df: DataFrame) -> DataFrame:
    """Compute unrounded metrics per `model` on the same test set in a single pass."""
    for model in models:
        test_df = model.transform(test_df, model.name)
    return compare_predictions(test_df, [model.name for model in models], "model")


def select_best_model(
    sales: DataFrame, trees: int = TREES, max_depth: int = MAX_DEPTH
) -> tuple[SalesModel | None, list[ModelScore]]:
    """Fit both models on an 80/20 train/test split and select the one with the lower test RMSE.

    RMSE is rounded to the cent, and ties go to the simpler linear model. The selected model is
    not refitted, so its metrics describe the exact model that is served.
    """
    split = train_test_split(select_features(sales))
    if split.row_count < MIN_ROWS:
        return None, []
    train_df = split.rows.filter("NOT is_test")
    linear = fit_linear(train_df)
    models = [linear, fit_forest(train_df, linear.encoder, trees, max_depth)]
    metrics = _collect_metrics_by_key(
        round_metrics(evaluate_models(models, split.rows.filter("is_test")))
    )
    best_model = min(models, key=lambda model: metrics[model.name].rmse)
    return best_model, [
        ModelScore(
            model.name, model.train_rows, *metrics[model.name][1:], model is best_model
        )
        for model in models
    ]


def fit_holdout_forest(split: Split) -> ForestModel | None:
    """Fit the default forest on the training set, or return None if the split is too small."""
    if split.row_count < MIN_ROWS:
        return None
    train_df = split.rows.filter("NOT is_test")
    return fit_forest(train_df, fit_encoder(train_df))


def top_feature_importances(
    spark: SparkSession, model: SalesModel | None, k: int = TOP_IMPORTANCES
) -> DataFrame:
    """Return a forest's top `k` features by importance. The result is empty for other models."""
    importances = model.importances() if model else {}
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    return create_small_dataframe(
        spark,
        [(rank, *entry) for rank, entry in enumerate(ranked, 1)],
        IMPORTANCES_SCHEMA,
    )


def cross_validate(
    sales: DataFrame,
    num_folds: int = FOLDS,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Run k-fold cross-validation, fitting the encoder and both models on training folds only."""
    split = assign_folds(select_features(sales), num_folds)
    if split.row_count < max(MIN_ROWS, num_folds):
        return create_small_dataframe(sales.sparkSession, [], FOLD_RESULTS_SCHEMA)

    training_sets = TrainingSets(
        "fold", f"array_remove(sequence(1, {num_folds}), part)"
    )
    equations = build_normal_equations(split.rows, training_sets)

    def evaluate_fold(fold: int) -> dict[str, Row]:
        train_df = split.rows.filter(f"fold != {fold}")
        test_df = split.rows.filter(f"fold = {fold}")
        forest = fit_forest(train_df, equations[fold].encoder, trees, max_depth)
        return _collect_metrics_by_key(
            evaluate_models([equations[fold].solve(), forest], test_df)
        )

    jobs = [partial(evaluate_fold, fold) for fold in sorted(equations)]
    results = run_in_parallel(sales.sparkSession, jobs, MAX_CONCURRENT_FOLDS)
    model_names = (LinearModel.name, ForestModel.name)
    best_name = min(
        model_names, key=lambda name: fmean(result[name].rmse for result in results)
    )
    rows = [
        (name, fold, *result[name][1:], name == best_name)
        for name in model_names
        for fold, result in enumerate(results, start=1)
    ]
    return create_small_dataframe(sales.sparkSession, rows, FOLD_RESULTS_SCHEMA)


def tune_forest(
    split: Split,
    tree_counts: Sequence[int] = TREE_COUNT_GRID,
    depths: Sequence[int] = DEPTH_GRID,
) -> DataFrame:
    """Grid-search tree count and depth on the holdout set. Ties go to the smallest forest.

    Trees are independent, so smaller forests reuse the first trees of the largest at each depth.
    """
    spark = split.rows.sparkSession
    if split.row_count < MIN_ROWS:
        return create_small_dataframe(spark, [], TUNING_RESULTS_SCHEMA)

    train_df = split.rows.filter("NOT is_test")
    test_df = split.rows.filter("is_test")
    depths_desc = sorted(depths, reverse=True)
    forests = fit_forests(
        train_df, fit_encoder(train_df), max(tree_counts), depths_desc
    )
    prediction_columns = {
        (depth, trees): f"{trees}x{depth}"
        for depth, trees in product(depths, tree_counts)
    }
    for depth, forest in forests.items():
        test_df = forest.transform_sizes(
            test_df, {prediction_columns[depth, trees]: trees for trees in tree_counts}
        )
    metrics = _collect_metrics_by_key(
        round_metrics(
            compare_predictions(test_df, list(prediction_columns.values()), "size")
        )
    )

    best_params = min(
        sorted(prediction_columns),
        key=lambda params: metrics[prediction_columns[params]].rmse,
    )
    rows = [
        (trees, depth, *metrics[name][1:], (depth, trees) == best_params)
        for (depth, trees), name in prediction_columns.items()
    ]
    return create_small_dataframe(spark, rows, TUNING_RESULTS_SCHEMA)


def yearly_backtest(sales: DataFrame) -> DataFrame:
    """Backtest the linear model on each year, training on an expanding window of prior years."""
    years = collect_at_most(
        sales.select("order_year").distinct(), MAX_YEARS, "order years"
    )
    if len(years) < 2:
        return create_small_dataframe(sales.sparkSession, [], BACKTEST_RESULTS_SCHEMA)

    years_sql = ", ".join(str(year) for (year,) in years)
    training_sets = TrainingSets(
        "order_year", f"filter(array({years_sql}), y -> y > part)"
    )
    models = {
        year: equations.solve()
        for year, equations in build_normal_equations(sales, training_sets).items()
    }
    scored_df = sales.filter(f"order_year >= {min(models)}")
    for test_year, model in models.items():
        scored_df = model.transform(scored_df, f"for_{test_year}")
    cases = " ".join(f"WHEN {test_year} THEN `for_{test_year}`" for test_year in models)
    scored_df = scored_df.withColumn(
        "prediction", F.expr(f"CASE order_year {cases} END")
    )
    train_rows_sql = ", ".join(
        f"{test_year}, {model.train_rows}L" for test_year, model in models.items()
    )
    return compute_regression_metrics(scored_df, ["order_year"]).selectExpr(
        "order_year AS test_year",
        f"map({train_rows_sql})[order_year] AS train_rows",
        "* EXCEPT (order_year)",
    )


def feature_ablation(equations: NormalEquations, test_df: DataFrame) -> DataFrame:
    """Evaluate the linear model with each feature removed. All six fits reuse `equations`."""
    variants = ["none", *FEATURE_COLUMNS]
    for name in variants:
        test_df = equations.solve(without=name).transform(test_df, f"without_{name}")
    scored_df = test_df.selectExpr(
        "sales", *[f"without_{name} AS {name}" for name in variants]
    )
    metrics_df = compare_predictions(scored_df, variants, "left_out")
    # An unpartitioned window is safe here: there are only six metric rows.
    baseline_rmse = "max(IF(left_out = 'none', rmse, NULL)) OVER ()"
    return metrics_df.selectExpr(
        "*", f"try_divide(rmse, {baseline_rmse}) AS rmse_ratio"
    )


def _collect_metrics_by_key(metrics_df: DataFrame) -> dict[str, Row]:
    return {row[0]: row for row in metrics_df.collect()}
