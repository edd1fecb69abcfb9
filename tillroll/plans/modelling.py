"""Feature engineering, training and model selection jobs for the sales models."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import features, metrics, selection, training
from tillroll.models.linear import LinearModel, fit_linear, build_normal_equations
from tillroll.operators import imputation
from tillroll.operators.requests import FORM_FIELDS, distinct_requests
from tillroll.plans import inputs
from tillroll.runtime.execution import (
    run_in_parallel,
    releasing_stages,
    create_small_dataframe,
)
from tillroll.runtime.outputs import resolve_output_folder
from tillroll.sources.targets import parse_target, overwrite_sales_table


@releasing_stages()
def training_workflow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Clean and chart the export, compare both models and save the best one with its metrics.

    If `table` is set (a folder, `table:<name>` or a JDBC URL), overwrite it with the cleaned rows.
    """
    clean_df = inputs.clean_sales(spark, data_dir, details=bool(table))
    comparison_df = training.train(clean_df, resolve_output_folder(spark, output_dir))
    if table:
        overwrite_sales_table(clean_df, parse_target(table))
    return comparison_df


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five features and the target for every dated sale in the ledger."""
    return features.select_features(inputs.labelled_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled ledger rows with a reproducible random 20% flagged as the holdout set."""
    return inputs.holdout_split(spark, data_dir).rows.drop("order_date")


def fitted_imputer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing request fields with values fitted on the ledger and saved to `fill_values`."""
    labelled_df = inputs.labelled_rows(spark, data_dir)
    fill_values = imputation.learn_fill_values(
        labelled_df, features.CATEGORICAL_FEATURES, ["quantity", "profit"]
    )
    imputation.save_fill_values(
        spark, fill_values, f"{resolve_output_folder(spark, output_dir)}/fill_values"
    )
    requests_df = distinct_requests(inputs.requests(spark, data_dir))
    return imputation.fill_and_count(
        requests_df.select("request_id", *FORM_FIELDS), fill_values
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's region and category using the ledger's sorted levels."""
    encoder = features.fit_encoder(inputs.labelled_rows(spark, data_dir))
    encoded_df = encoder.one_hot(distinct_requests(inputs.requests(spark, data_dir)))
    return encoded_df.select("request_id", "region_indicators", "category_indicators")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's feature vector using an encoder fitted on the ledger."""
    encoder = features.fit_encoder(inputs.labelled_rows(spark, data_dir))
    encoded_df = encoder.assemble(distinct_requests(inputs.requests(spark, data_dir)))
    return encoded_df.select("request_id", "features")


@releasing_stages()
def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on all dated sales in the ledger and return its coefficients."""
    model = fit_linear(inputs.labelled_rows(spark, data_dir))
    return create_small_dataframe(
        spark, model.terms() if model else [], "term string, coefficient double"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and score both the training and holdout rows of the ledger."""
    split = inputs.holdout_split(spark, data_dir)
    forest = selection.fit_holdout_forest(split)
    predictions_df = (
        forest.transform(split.rows) if forest else _empty_predictions(split.rows)
    )
    return predictions_df.select(
        "order_id", "order_date", "sales", "is_test", "prediction"
    )


@releasing_stages()
def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most important features of a random forest fitted on the ledger."""
    forest = selection.fit_holdout_forest(
        inputs.holdout_split(spark, data_dir, details=False)
    )
    return selection.top_feature_importances(spark, forest)


@releasing_stages()
def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and metrics of the best model on the ledger's holdout set."""
    _, scores = selection.select_best_model(inputs.labelled_rows(spark, data_dir))
    return (
        create_small_dataframe(spark, scores, selection.COMPARISON_SCHEMA)
        .filter("is_best")
        .drop("is_best")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample RMSE, MAE and R2 of the ledger's linear model on the cleaned export."""
    metrics_df = metrics.round_metrics(
        metrics.compute_regression_metrics(_score_export(spark, data_dir))
    )
    return metrics_df.selectExpr(f"'{LinearModel.name}' AS model", "*")


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error and bias on the cleaned export, per region and category."""
    return metrics.compute_error_profile(
        _score_export(spark, data_dir), features.CATEGORICAL_FEATURES, "row_count"
    )


@releasing_stages()
def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of both models on the ledger and flag the best overall."""
    return selection.cross_validate(inputs.labelled_rows(spark, data_dir))


@releasing_stages()
def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for random forests with fewer or shallower trees than the default."""
    return selection.tune_forest(inputs.holdout_split(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model on each year, training only on earlier years."""
    return selection.yearly_backtest(inputs.labelled_rows(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping each feature degrades the ledger's linear model on the cleaned export."""
    equations, clean_df = run_in_parallel(
        spark,
        [
            lambda: build_normal_equations(inputs.labelled_rows(spark, data_dir)),
            lambda: inputs.clean_sales(spark, data_dir),
        ],
    )
    if not equations:
        return create_small_dataframe(spark, [], selection.ABLATION_RESULTS_SCHEMA)
    return selection.feature_ablation(equations[0], clean_df)


def _score_export(spark: SparkSession, data_dir: str) -> DataFrame:
    model, clean_df = inputs.linear_model_and_clean_sales(spark, data_dir)
    return model.transform(clean_df) if model else _empty_predictions(clean_df)


def _empty_predictions(rows: DataFrame) -> DataFrame:
    """Return an empty predictions DataFrame, used when there is too little data to fit a model."""
    return rows.filter("false").selectExpr("*", "double(NULL) AS prediction")
