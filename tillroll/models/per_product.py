"""Per-product least-squares regression of sales on quantity, profit and month.

Spark aggregates each product's rows to a fixed number of sums and cross-product sums. With amounts
in cents these are integers, so the normal equations are solved exactly: collinear features give a
determinant of exactly zero, with no tolerance to tune.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from operator import mul

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PRODUCT_ROWS = 30

# Integer-valued SQL expressions for the three features and the target.
_VARIABLES = {
    "units": "quantity",
    "profit_cents": "profit * 100",
    "month": "order_month",
    "sales_cents": "sales * 100",
}
_VARIABLE_PAIRS = tuple(combinations_with_replacement(range(len(_VARIABLES)), 2))
_FIT_SCHEMA = "intercept double, quantity_coef double, profit_coef double, month_coef double, rmse double"


def product_models(
    dated_sales_df: DataFrame, min_rows: int = MIN_PRODUCT_ROWS
) -> DataFrame:
    """Return coefficients and RMSE for each product with enough complete ledger rows.

    Both are null if the normal equations are singular, e.g. when all orders fall in one month.
    """
    complete_df = dated_sales_df.dropna(subset=["product_name", "quantity", "profit"])
    cast_exprs = [
        f"CAST({expr} AS decimal(10,0)) AS {name}" for name, expr in _VARIABLES.items()
    ]
    integer_df = complete_df.selectExpr("product_name", *cast_exprs)
    names = list(_VARIABLES)
    sum_exprs = [f"sum({name})" for name in names] + [
        f"sum({names[i]} * {names[j]})" for i, j in _VARIABLE_PAIRS
    ]
    moments_df = integer_df.groupBy("product_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"array({', '.join(sum_exprs)}) AS sums"),
    )

    @F.pandas_udf(_FIT_SCHEMA)
    def fit(row_counts: pd.Series, sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_solve_normal_equations, row_counts.tolist(), sums))

    fitted_df = moments_df.where(f"row_count >= {min_rows}").withColumn(
        "fit", fit("row_count", "sums")
    )
    return fitted_df.select("product_name", "row_count", "fit.*")


def _solve_normal_equations(n: int, moments: Sequence) -> tuple[float, ...]:
    """Solve the centred normal equations by Cramer's rule, using integer arithmetic."""
    sums = [int(value) for value in moments[: len(_VARIABLES)]]
    scatter = [[0] * len(sums) for _ in sums]
    for (i, j), cross_product in zip(_VARIABLE_PAIRS, moments[len(sums) :]):
        scatter[i][j] = scatter[j][i] = n * int(cross_product) - sums[i] * sums[j]

    *gram, rhs = [row[:3] for row in scatter]
    det = _determinant(gram)
    if det == 0:
        return (math.nan,) * 5
    slope_numerators = [
        _determinant([*gram[:k], rhs, *gram[k + 1 :]]) for k in range(3)
    ]
    intercept_numerator = sums[3] * det - sum(map(mul, slope_numerators, sums))
    rss_numerator = scatter[3][3] * det - sum(map(mul, slope_numerators, rhs))
    return (
        intercept_numerator / (100 * n * det),
        slope_numerators[0] / (100 * det),
        slope_numerators[1] / det,
        slope_numerators[2] / (100 * det),
        math.sqrt(rss_numerator / det) / (100 * n),
    )


def _determinant(matrix: Sequence[Sequence[int]]) -> int:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
