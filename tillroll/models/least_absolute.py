"""Least absolute deviations (LAD) regression of sales for each category.

There is no closed-form solution, and a category may be far too large for one task, so this uses the
aggregate and iterative disaggregate algorithm (Park and Klabjan, 2016). Each pass aggregates a
category's rows into cells with similar features and residuals, then solves the reduced problem
exactly. Residuals can only cancel within a cell, so the reduced optimum is a lower bound on the
true minimum. The next pass evaluates that fit on all rows and splits the cells by its residuals,
until the measured error and the lower bound converge.
"""

import logging
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import log_scale_bucket
from tillroll.functions.money import TICKS_PER_UNIT, to_ticks
from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import (
    repartition_and_group,
    create_small_dataframe,
    stage,
    staged,
)

log = logging.getLogger(__name__)

MIN_CATEGORY_ROWS = 30
# A fit has converged when its MAE is within either tolerance of the lower bound.
RELATIVE_GAP_TOLERANCE = 5e-4
ABSOLUTE_GAP_TOLERANCE = 5e-7
MAX_PASSES = 40

_FEATURE_COLUMNS = ("quantity", "profit", "order_month")
_COEFFICIENT_COLUMNS = ("intercept", "quantity_coef", "profit_coef", "month_coef")
# `fits` holds the coefficient history, newest first; `mae` is measured for `fits[1]`.
_STATE_SCHEMA = "category string, row_count bigint, fits array<array<double>>, mae double, settled boolean"


def least_absolute_fit(
    sales_df: DataFrame, min_rows: int = MIN_CATEGORY_ROWS, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return coefficients, `mae` and `settled` (converged) per category with enough complete rows."""
    spark, result_dfs = sales_df.sparkSession, []
    with staged(
        sales_df.select("category", *_FEATURE_COLUMNS, "sales").dropna()
    ) as train_df:
        # The window runs over a category's aggregated cells, not its raw rows.
        cells_df = _aggregate_cells(train_df, 0).selectExpr(
            "*", "sum(row_count) OVER (PARTITION BY category) size"
        )
        pending_df = _refit(
            cells_df.where(f"size >= {min_rows}"),
            create_small_dataframe(spark, [], _STATE_SCHEMA),
        )
        for num_fits in range(1, max_passes + 1):
            active_df = join_lookup(
                train_df, pending_df.select("category", "fits"), ["category"]
            )
            state_df = _refit(_aggregate_cells(active_df, num_fits), pending_df)
            result_dfs.append(state_df.where("settled"))
            pending_df = state_df.where("NOT settled")
            if pending_df.isEmpty():
                break
        else:
            log.warning(
                "The fits of %d categories have not settled.", pending_df.count()
            )
            result_dfs.append(pending_df)
    coefficient_exprs = [
        f"fits[1][{i}] AS {name}" for i, name in enumerate(_COEFFICIENT_COLUMNS)
    ]
    return reduce(DataFrame.union, result_dfs).selectExpr(
        "category", "row_count", *coefficient_exprs, "mae", "settled"
    )


def _refit(cells: DataFrame, pending_df: DataFrame) -> DataFrame:
    cell_groups = repartition_and_group(cells, "category")
    fit_groups = repartition_and_group(
        pending_df.select("category", "fits"), "category"
    )
    return stage(
        cell_groups.cogroup(fit_groups).applyInPandas(_update_fit_state, _STATE_SCHEMA)
    )


def _update_fit_state(cells: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    """Check a category's latest fit for convergence and compute the next candidate fit."""
    row_count = cells["row_count"].sum()
    design = cells[["row_count", *_FEATURE_COLUMNS]].to_numpy(float)
    next_fit, lower_bound = _minimise_absolute_error(design, cells["sales"].to_numpy())
    mae = cells["error"].sum() / row_count
    mae_bound = max(lower_bound / row_count, 0)
    converged = mae - mae_bound <= max(
        RELATIVE_GAP_TOLERANCE * mae_bound, ABSOLUTE_GAP_TOLERANCE
    )
    fits = [next_fit, *chain.from_iterable(earlier["fits"])]
    return pd.DataFrame([(cells["category"].iloc[0], row_count, fits, mae, converged)])


def _aggregate_cells(df: DataFrame, num_fits: int) -> DataFrame:
    """Aggregate rows by log-scale buckets and by the sign of their residual under each fit so far.

    The number of cells depends on the value ranges, not on the row count.
    """

    def build_residual_sql(fit_idx: int) -> str:
        terms = [
            f"fits[{fit_idx}][{i}] * {name}"
            for i, name in enumerate(["1", *_FEATURE_COLUMNS])
        ]
        return f"sales - ({' + '.join(terms)})"

    residuals_df = df.selectExpr(
        "*", f"{build_residual_sql(0) if num_fits else 'sales'} AS error"
    )
    group_cols = [
        log_scale_bucket("error", 1),
        log_scale_bucket("quantity", 1),
        log_scale_bucket("profit", 2),
        F.expr("(order_month - 1) DIV 3"),
        *[
            F.expr(f"{build_residual_sql(fit_idx)} > 0")
            for fit_idx in range(1, num_fits)
        ],
    ]
    # Sum in fixed point: rounding errors would mask the final improvements to a near-perfect fit.
    sum_cols = [
        (F.sum(to_ticks(name)) / TICKS_PER_UNIT).alias(name)
        for name in (*_FEATURE_COLUMNS, "sales")
    ]
    cells_df = residuals_df.groupBy("category", *group_cols).agg(
        *sum_cols, F.expr("sum(abs(error)) AS error"), F.expr("count(*) AS row_count")
    )
    return cells_df.select("category", *_FEATURE_COLUMNS, "sales", "error", "row_count")


def _minimise_absolute_error(
    design: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the coefficients minimising total absolute error, and a lower bound on that error.

    Uses a primal-dual interior point method (Portnoy and Koenker, 1997). `dual` stays within
    (-1, 1) and orthogonal to the design matrix, which makes `dual @ residuals` a valid bound.
    """
    norms = np.maximum(np.linalg.norm(design, axis=0), np.finfo(float).tiny ** 0.5)
    basis, singular_values, vt = np.linalg.svd(design / norms, full_matrices=False)
    rank_mask = singular_values > 1e-11 * singular_values[0]
    basis = basis[:, rank_mask]

    primal = basis.T @ target
    residuals = target - basis @ primal
    dual = np.zeros(len(target))
    pos_slack = np.maximum(residuals, 0) + np.abs(residuals).mean()
    neg_slack = pos_slack - residuals
    abs_tolerance = 1e-14 * np.abs(target).sum()
    for _ in range(100):
        duality_gap = pos_slack @ (1 - dual) + neg_slack @ (1 + dual)
        if duality_gap <= 1e-7 * np.abs(residuals).sum() + abs_tolerance:
            break
        barrier = 0.1 * duality_gap / (2 * len(target))
        sqrt_weights = (pos_slack / (1 - dual) + neg_slack / (1 + dual)) ** -0.5
        rhs = residuals - barrier / (1 - dual) + barrier / (1 + dual)
        primal_step = np.linalg.lstsq(
            basis * sqrt_weights[:, None], rhs * sqrt_weights, rcond=None
        )[0]
        dual_step = sqrt_weights**2 * (rhs - basis @ primal_step)
        pos_step = (barrier + pos_slack * dual_step) / (1 - dual) - pos_slack
        neg_step = (barrier - neg_slack * dual_step) / (1 + dual) - neg_slack

        step_size = 0.99 / max(
            1, (-pos_step / pos_slack).max(), (-neg_step / neg_slack).max()
        )
        primal += step_size * primal_step
        pos_slack = pos_slack + step_size * pos_step
        neg_slack = neg_slack + step_size * neg_step
        residuals = target - basis @ primal
        dual += (
            dual_step
            * 0.99
            / max(1, (dual_step / (1 - dual)).max(), (-dual_step / (1 + dual)).max())
        )

    coefficients = vt[rank_mask].T @ (primal / singular_values[rank_mask])
    return np.where(design.any(axis=0), coefficients / norms, 0), float(
        dual @ residuals
    )
