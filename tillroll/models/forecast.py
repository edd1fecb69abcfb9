"""Top-down monthly sales forecasts for every region and category.

Individual series are too noisy to extrapolate, so only the shop total is forecast, using
year-on-year growth and seasonality. That total is allocated to categories by their historical share
of the calendar month, and within each category to regions by their historical share.

All historical months contribute, weighted by recency. Age is measured in trading months rather than
calendar months: a month without orders is treated as missing data, and one with very few orders
counts as a fraction. A mistyped year therefore neither down-weights the valid history nor distorts
its trend.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.runtime.execution import collect_at_most, create_small_dataframe, stage

HORIZON_MONTHS = 12
MIN_SPAN_MONTHS = 36
MAX_MONTHS = 12 * 9_999

HALF_LIFE_MONTHS = 24
LEVEL_HALF_LIFE_MONTHS = 6
# A month counts in full once it reaches this share of the order-weighted median monthly order count.
FULL_MONTH_SHARE = 0.25
# Maximum number of months the trend advances across a gap in the data.
MAX_GAP_MONTHS = 3
# Log-scale residuals are clipped at this threshold to limit the influence of outliers on a mean.
HUBER_DELTA = 0.1
# Shrinkage prior: a category's seasonal share gets half weight at this many orders per calendar month.
SEASON_PRIOR_ORDERS = 50
MAX_YEARLY_GROWTH = 2.0

FORECAST_SCHEMA = """region string, category string, month_start date,
              is_backtest boolean, actual_sales double, forecast_sales double"""


class _SalesHistory(NamedTuple):
    """Shop totals for months with orders: month index, sales and fraction of a full trading month."""

    months: np.ndarray
    sales: np.ndarray
    fullness: np.ndarray

    def weights(self, half_life: int = HALF_LIFE_MONTHS) -> np.ndarray:
        ages = self.fullness.sum() - self.fullness.cumsum()
        return self.fullness * 0.5 ** (ages / half_life)


def monthly_sales_forecast(dated_sales_df: DataFrame) -> DataFrame:
    """Forecast the next twelve months, and backtest the last twelve using only earlier data."""
    monthly_df = stage(
        dated_sales_df.groupBy(
            "region", "category", F.expr("order_year * 12 + order_month - 1 AS month")
        ).agg(F.expr("sum(sales) AS sales"), F.expr("count(*) AS orders"))
    )
    totals_df = monthly_df.groupBy("month").agg(
        F.expr("double(sum(sales))"), F.expr("sum(orders)")
    )
    totals = sorted(collect_at_most(totals_df, MAX_MONTHS, "months with sales"))
    if not totals or totals[-1].month - totals[0].month + 1 < MIN_SPAN_MONTHS:
        return create_small_dataframe(dated_sales_df.sparkSession, [], FORECAST_SCHEMA)

    last_month = totals[-1].month
    series_df = monthly_df.filter("region IS NOT NULL AND category IS NOT NULL")
    forecasts_df = _forecast_series(
        series_df, totals, last_month - HORIZON_MONTHS
    ).union(_forecast_series(series_df, totals, last_month))
    return forecasts_df.join(
        series_df, ["region", "category", "month"], "left"
    ).selectExpr(
        "region",
        "category",
        f"add_months(DATE '{date.min}', month - 12) AS month_start",
        f"month <= {last_month} AS is_backtest",
        f"IF(month <= {last_month}, double(coalesce(sales, 0)), NULL) AS actual_sales",
        "round(forecast_sales, 2) AS forecast_sales",
    )


def _forecast_series(
    series_df: DataFrame, shop_totals: list[tuple], origin: int
) -> DataFrame:
    """Forecast every series for the year after `origin`, using only data up to that month."""
    history = _build_sales_history([row for row in shop_totals if row[0] <= origin])
    weights = history.weights()
    seasonal_totals = np.bincount(
        history.months % 12, weights * history.sales, minlength=12
    )
    horizon_df = create_small_dataframe(
        series_df.sparkSession,
        [
            (month, month % 12, total, float(seasonal_totals[month % 12]))
            for month, total in _forecast_shop_totals(history, origin).items()
        ],
        "month int, season int, shop_forecast double, shop_in_season double",
    )

    # `weights_df` has at most one row per month, so it is safe to broadcast.
    month_weights = zip(history.months.tolist(), weights.tolist())
    weights_df = create_small_dataframe(
        series_df.sparkSession, month_weights, "month int, weight double"
    )
    weighted_df = series_df.join(F.broadcast(weights_df), "month", "left").selectExpr(
        "region",
        "category",
        "pmod(month, 12) AS season",
        "coalesce(weight, 0) * sales AS sales",
        "coalesce(weight, 0) * orders AS orders",
    )
    season_sums_sql = ", ".join(
        f"sum(IF(season = {season}, sales, 0))" for season in range(12)
    )
    category_stats_df = weighted_df.groupBy("category").agg(
        F.expr("sum(sales) AS category_sales"),
        F.expr(f"sum(orders) / (sum(orders) + 12 * {SEASON_PRIOR_ORDERS}) AS trust"),
        F.expr(f"array({season_sums_sql}) AS by_season"),
    )
    overall_share_sql = f"category_sales / {float(seasonal_totals.sum())!r}D"
    season_share_sql = (
        f"coalesce(try_divide(category_in_season, shop_in_season), {overall_share_sql})"
    )
    # `horizon_df` has twelve rows, so it is safe to broadcast.
    return (
        weighted_df.groupBy("region", "category")
        .agg(F.expr("sum(sales) AS series_sales"))
        .join(category_stats_df, "category")
        .selectExpr("*", "posexplode(by_season) AS (season, category_in_season)")
        .join(F.broadcast(horizon_df), "season")
        .selectExpr(
            "region",
            "category",
            "month",
            f"""shop_forecast * (trust * {season_share_sql} + (1 - trust) * {overall_share_sql})
                * coalesce(try_divide(series_sales, category_sales), 0) AS forecast_sales""",
        )
    )


def _build_sales_history(shop_totals: list[tuple]) -> _SalesHistory:
    months, sales, order_counts = map(np.array, zip(*shop_totals))
    sorted_counts = np.sort(order_counts)
    weighted_median = sorted_counts[
        np.searchsorted(sorted_counts.cumsum(), sorted_counts.sum() / 2)
    ]
    return _SalesHistory(
        months,
        sales,
        np.minimum(order_counts / (FULL_MONTH_SHARE * weighted_median), 1),
    )


def _forecast_shop_totals(history: _SalesHistory, origin: int) -> dict[int, float]:
    """Forecast the shop's monthly totals with a log-linear trend and monthly seasonality."""
    months = history.months
    log_sales = np.log(history.sales)
    weights = history.weights()
    _, curr_idx, prev_idx = np.intersect1d(months, months + 12, return_indices=True)
    yoy_growth = _huber_mean(
        log_sales[curr_idx] - log_sales[prev_idx],
        weights[curr_idx] * history.fullness[prev_idx],
    )
    slope = (
        np.clip(yoy_growth, -np.log(MAX_YEARLY_GROWTH), np.log(MAX_YEARLY_GROWTH)) / 12
    )

    time_steps = (
        np.minimum(np.diff(months, prepend=months[0]), MAX_GAP_MONTHS)
        * history.fullness
    )
    detrended = log_sales - slope * (time_steps.cumsum() - time_steps.sum())
    deviations = detrended - _huber_mean(detrended, weights)
    month_of_year = months % 12
    seasonality = np.array(
        [_huber_mean(deviations, weights * (month_of_year == m)) for m in range(12)]
    )
    level = _huber_mean(
        detrended - seasonality[month_of_year], history.weights(LEVEL_HALF_LIFE_MONTHS)
    )
    return {
        origin
        + step: float(np.exp(level + slope * step + seasonality[(origin + step) % 12]))
        for step in range(1, HORIZON_MONTHS + 1)
    }


def _huber_mean(values: np.ndarray, weights: np.ndarray) -> float:
    """Compute the weighted Huber mean by bisection. Return 0 if all weights are zero."""
    if not weights.any():
        return 0.0
    low, high = values.min(), values.max()
    while high - low > 1e-12:
        mid = (low + high) / 2
        clipped_residual_sum = weights @ np.clip(
            values - mid, -HUBER_DELTA, HUBER_DELTA
        )
        low, high = (mid, high) if clipped_residual_sum > 0 else (low, mid)
    return float(low)
