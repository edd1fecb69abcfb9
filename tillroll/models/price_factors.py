"""Multiplicative decomposition of unit prices into category, region and month factors.

The factors must reproduce the marginal sales totals of every category, region and month. These are
the estimating equations of a log-linear Poisson model. They are solved by damped Newton steps, each
computed by conjugate gradients over the aggregated cells. This converges even when few orders
connect two subsets of the data, where iterative proportional fitting would need thousands of
iterations.
"""

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.models.cells import (
    CellTable,
    collect_levels,
    solve_conjugate_gradient,
    hold,
    get_level_indices,
    with_level_value,
)
from tillroll.runtime.execution import run_in_parallel, stage

log = logging.getLogger(__name__)

DIMENSIONS = ("category", "region", "order_month")
TOLERANCE = 1e-10
MAX_PASSES = 200

_STEP_TOLERANCE = 1e-8
# The factors are identifiable only up to scale; a small ridge term makes the Newton step unique.
_RIDGE = 1e-12
_FITTED_PRICE_SQL = f"exp({' + '.join(f'log_{name}' for name in DIMENSIONS)})"


class FactorFit(NamedTuple):
    """Fit result: cells with their `fitted_price`, the factor table and a convergence flag."""

    cells: DataFrame
    factors: DataFrame
    settled: bool


class _Cells(NamedTuple):
    slots: np.ndarray
    units: np.ndarray
    sales: np.ndarray

    def fitted_sales(self, log_factors: np.ndarray) -> np.ndarray:
        return self.units * np.exp(log_factors[self.slots].sum(axis=0))


def fit_price_factors(
    dated_sales_df: DataFrame, max_passes: int = MAX_PASSES
) -> FactorFit:
    """Fit price factors on sales with a non-null region and category and a positive quantity.

    Category factors are unit prices. Region and month factors are normalised to a geometric mean
    of 1 across cells. Each pass is one Newton step.
    """
    cells_df = stage(
        dated_sales_df.filter(
            "region IS NOT NULL AND category IS NOT NULL AND quantity > 0"
        )
        .groupBy(*DIMENSIONS)
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr("double(sum(sales)) AS total_sales"),
        )
    )
    levels, cell_data = run_in_parallel(
        cells_df.sparkSession,
        [partial(_collect_dimension_levels, cells_df), partial(hold, cells_df)],
    )
    table = CellTable(
        cell_data, [len(names) for names in levels], partial(_to_cell_arrays, levels)
    )
    log_factors, max_error = _fit_log_factors(table, max_passes)
    converged = bool(max_error <= TOLERANCE)
    if not converged:
        log.warning(
            "The price factors have not settled: a total is still off by %.2g.",
            max_error,
        )

    fitted_df = cells_df
    log_factor_iter = iter(log_factors[:, 0].tolist())
    for name, level_names in zip(DIMENSIONS, levels):
        level_col = F.col(name).cast("string")
        fitted_df = with_level_value(
            fitted_df, level_col, dict(zip(level_names, log_factor_iter)), f"log_{name}"
        )
    return FactorFit(
        fitted_df.selectExpr(*cells_df.columns, f"{_FITTED_PRICE_SQL} AS fitted_price"),
        _build_factor_table(fitted_df).withColumn("settled", F.lit(converged)),
        converged,
    )


def _build_factor_table(fitted_df: DataFrame) -> DataFrame:
    """Return one row per level, with the region and month scale absorbed into the category factors."""
    means = fitted_df.selectExpr(
        "nvl(avg(log_region), 0)", "nvl(avg(log_order_month), 0)"
    ).first()
    shifts = zip(DIMENSIONS, [sum(means), -means[0], -means[1]])
    row_exprs = [
        f"'{name}', string({name}), exp(log_{name} + {shift!r}D)"
        for name, shift in shifts
    ]
    stack_sql = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (dimension, level_name, factor)"
    return fitted_df.selectExpr(stack_sql).distinct()


def _collect_dimension_levels(cells: DataFrame) -> list[list[str]]:
    """Collect the sorted distinct levels of each dimension."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in DIMENSIONS)
    rows = sorted(
        collect_levels(
            cells.selectExpr(f"stack({len(DIMENSIONS)}, {stack_args})").distinct()
        )
    )
    return [
        [level for dimension, level in rows if dimension == name] for name in DIMENSIONS
    ]


def _to_cell_arrays(levels: list[list[str]], table: pa.Table) -> _Cells:
    slot_offsets = np.cumsum([0, *map(len, levels[:-1])])[:, None]
    level_idx = np.array(
        [
            get_level_indices(table[name], names)
            for name, names in zip(DIMENSIONS, levels)
        ]
    )
    units, sales = (
        table[name].to_numpy()[:, None] * 1.0 for name in ("units", "total_sales")
    )
    return _Cells(level_idx + slot_offsets, units, sales)


def _fit_log_factors(table: CellTable, max_passes: int) -> tuple[np.ndarray, float]:
    """Return each slot's fitted log factor and the maximum relative error of the marginal totals."""
    sales = table.per_slot(lambda cells: cells.sales)
    units = table.per_slot(lambda c: c.units)
    log_factors = np.log(sales / units)
    log_factors[table.level_counts[0] :] = 0
    for remaining_passes in range(max_passes, -1, -1):
        fitted_totals = table.per_slot(
            partial(_Cells.fitted_sales, log_factors=log_factors)
        )
        max_error = np.abs(fitted_totals / sales - 1).max(initial=0)
        if max_error <= TOLERANCE or not remaining_passes:
            break
        log_factors = log_factors + _damped_newton_step(
            table, log_factors, fitted_totals, sales
        )
    return log_factors, max_error


def _damped_newton_step(
    table: CellTable,
    log_factors: np.ndarray,
    fitted_totals: np.ndarray,
    sales: np.ndarray,
) -> np.ndarray:
    """Compute a Newton step, damped to prevent overshooting (Sun and Tran-Dinh, 2019)."""

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        def compute_sales_delta(cells: _Cells) -> np.ndarray:
            return cells.fitted_sales(log_factors) * vector[cells.slots].sum(axis=0)

        return table.per_slot(compute_sales_delta) + _RIDGE * fitted_totals * vector

    step = solve_conjugate_gradient(
        apply_hessian, fitted_totals, sales - fitted_totals, _STEP_TOLERANCE
    )
    log_price_deltas = table.per_slot(
        lambda cells: np.abs(step[cells.slots].sum(axis=0)), "max"
    )
    max_delta = log_price_deltas.max(initial=np.finfo(float).tiny)
    return step * np.log1p(max_delta) / max_delta
