"""Regression metrics for predictions of `sales`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import SQUARE_SAFE_SCALE


def _overflow_safe_sql(template: str) -> str:
    """Build SQL from `template`, using a `{scale}` of 1 unless squaring could overflow."""
    unscaled_sql, scaled_sql = (
        template.format(scale=f"{scale!r}D") for scale in (1.0, SQUARE_SAFE_SCALE)
    )
    return f"IF(max(abs(sales)) + max(abs(prediction)) < 1e140, {unscaled_sql}, {scaled_sql})"


_ERROR_SQL = "(sales * {scale} - prediction * {scale})"
_MSE_SQL = f"avg({_ERROR_SQL} * {_ERROR_SQL})"
_RMSE_SQL = _overflow_safe_sql(f"sqrt({_MSE_SQL}) / {{scale}}") + " AS rmse"
_MAE_SQL = _overflow_safe_sql(f"avg(abs{_ERROR_SQL}) / {{scale}}") + " AS mae"
_UNEXPLAINED_VARIANCE_SQL = _overflow_safe_sql(
    f"try_divide({_MSE_SQL}, var_pop(sales * {{scale}}))"
)
_R2_SQL = f"IF(min(sales) < max(sales), 1 - {_UNEXPLAINED_VARIANCE_SQL}, NULL) AS r2"


def compute_regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `test_rows`, `rmse`, `mae` and `r2` for `prediction`. R2 is null for constant sales."""
    return scored_df.groupBy(*group_cols).agg(
        *map(F.expr, ["count(*) AS test_rows", _RMSE_SQL, _MAE_SQL, _R2_SQL])
    )


def compare_predictions(
    scored_df: DataFrame, prediction_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Compute metrics for several prediction columns in one pass, identifying each in `name_col`."""
    unpivoted_df = scored_df.unpivot(
        "sales", [f"`{name}`" for name in prediction_cols], name_col, "prediction"
    )
    return compute_regression_metrics(unpivoted_df, [name_col])


def round_metrics(metrics_df: DataFrame) -> DataFrame:
    """Round metrics for reporting and comparison: errors to the cent, R2 to four decimal places."""
    decimals = {"rmse": 2, "mae": 2, "r2": 4}
    return metrics_df.withColumns(
        {name: F.bround(name, digits) for name, digits in decimals.items()}
    )


def compute_error_profile(
    scored_df: DataFrame, group_cols: Sequence[str | Column], count_col: str
) -> DataFrame:
    """Compute RMSE and MAE per group, along with mean sales and mean prediction to show bias."""
    agg_exprs = [
        f"count(*) AS {count_col}",
        "avg(sales) AS mean_sales",
        "avg(prediction) AS mean_prediction",
        _RMSE_SQL,
        _MAE_SQL,
    ]
    return scored_df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
