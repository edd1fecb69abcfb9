"""Detect mistyped amounts by iterative sigma clipping of each product's unit prices.

Each iteration removes prices more than three standard deviations plus half a cent from the
product's mean, until an iteration removes nothing. The retained prices always form a contiguous
range, so a product's state is just its `low` and `high` bounds.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import stage

DEVIATIONS = 3
SLACK = 0.005

# Products with more distinct prices than this are clipped by Spark aggregations, not in one task.
PRICES_PER_TASK = 250_000

_RANGE_SCHEMA = (
    "low double, high double, kept_rows bigint, rounds int, mean_price double"
)


def with_unit_price(ledger: DataFrame) -> DataFrame:
    """Keep rows with a product name and positive sales and quantity, and add `unit_price`."""
    valid_sales = ledger.where(
        "product_name IS NOT NULL AND sales > 0 AND quantity > 0"
    )
    return valid_sales.selectExpr("*", "double(sales) / quantity AS unit_price")


def compute_clipping_bounds(priced_sales: DataFrame) -> DataFrame:
    """Compute the final price bounds and clipping statistics for each product."""
    prices = stage(
        priced_sales.groupBy("product_name", "unit_price").agg(
            F.expr("count(*) AS weight")
        )
    )
    if prices.count() <= PRICES_PER_TASK:
        return stage(_sigma_clip_in_tasks(prices))

    product_stats = prices.groupBy("product_name").agg(
        F.expr("count(*) AS price_count"),
        F.expr("sum(weight) AS row_count"),
        F.expr("sum(weight * unit_price) / sum(weight) AS last_mean"),
    )
    large_products = stage(
        product_stats.where(f"price_count > {PRICES_PER_TASK}").drop("price_count")
    )
    bounds = _sigma_clip_in_tasks(
        join_lookup(prices, large_products, ["product_name"], "left_anti")
    )
    if not large_products.isEmpty():
        large_product_prices = stage(
            join_lookup(prices, large_products, ["product_name"], "left_semi")
        )
        bounds = bounds.unionByName(
            _sigma_clip_distributed(large_product_prices, large_products)
        )
    return stage(bounds)


def clipping_summary(bounds: DataFrame) -> DataFrame:
    return bounds.selectExpr(
        "product_name",
        "row_count",
        "row_count - kept_rows AS removed_rows",
        "rounds",
        "mean_price",
    )


def removed_rows(priced_sales: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the outlier rows, each with its product's mean price after clipping."""
    clipped_products = bounds.where("rounds > 0").select(
        "product_name", "low", "high", "mean_price"
    )
    joined = join_lookup(priced_sales, clipped_products, ["product_name"])
    return joined.where("unit_price NOT BETWEEN low AND high").select(
        *priced_sales.columns, "mean_price"
    )


def _sigma_clip_in_tasks(prices: DataFrame) -> DataFrame:
    """Sigma-clip products with at most `PRICES_PER_TASK` distinct prices in a pandas UDF."""

    @F.pandas_udf(_RANGE_SCHEMA)
    def clip(price_lists: pd.Series, weight_lists: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_sigma_clip, price_lists, weight_lists))

    prices_by_product = prices.groupBy("product_name").agg(
        F.expr("sum(weight) AS row_count"),
        F.expr("sort_array(collect_list(struct(unit_price, weight))) AS prices"),
    )
    clipped = prices_by_product.withColumn(
        "result", clip("prices.unit_price", "prices.weight")
    )
    return clipped.select("product_name", "row_count", "result.*")


def _sigma_clip(
    prices: np.ndarray, weights: np.ndarray
) -> tuple[float, float, int, int, float]:
    iterations = 0
    while True:
        row_count = weights.sum()
        mean = (prices * weights).sum() / row_count
        abs_deviations = np.abs(prices - mean)
        stddev = np.sqrt((abs_deviations**2 * weights).sum() / row_count)
        inlier_mask = abs_deviations <= DEVIATIONS * stddev + SLACK
        if inlier_mask.all():
            return prices[0], prices[-1], row_count, iterations, mean
        prices = prices[inlier_mask]
        weights = weights[inlier_mask]
        iterations = iterations + 1


def _sigma_clip_distributed(prices: DataFrame, product_stats: DataFrame) -> DataFrame:
    """Run each iteration as one aggregation over the prices of products that have not converged.

    A product has converged when the bounds from its previous iteration remove no rows.
    """
    converged = []
    active_products = product_stats.selectExpr(
        "*", "0D AS low", "double('inf') AS high", "0L AS rows_before"
    )
    while not active_products.isEmpty():
        # Center on the previous mean to avoid catastrophic cancellation when the variance is small.
        inliers = (
            join_lookup(prices, active_products, ["product_name"])
            .where("unit_price BETWEEN low AND high")
            .selectExpr("*", "unit_price - last_mean AS offset")
        )
        stats = stage(
            inliers.groupBy(
                "product_name", "row_count", "rows_before", "last_mean"
            ).agg(
                F.expr("min(unit_price) AS low"),
                F.expr("max(unit_price) AS high"),
                F.expr("sum(weight) AS kept_rows"),
                F.expr("last_mean + sum(weight * offset) / sum(weight) AS mean_price"),
                F.expr("sum(weight * offset * offset) / sum(weight) AS mean_square"),
            )
        )
        converged.append(
            stats.where("kept_rows = rows_before").selectExpr(
                "* EXCEPT (rows_before, last_mean, mean_square)",
                f"{len(converged) - 1} AS rounds",
            )
        )
        variance = "greatest(mean_square - pow(mean_price - last_mean, 2), 0)"
        threshold = f"({DEVIATIONS} * sqrt({variance}) + {SLACK}D)"
        active_products = stats.where("kept_rows != rows_before").selectExpr(
            "product_name",
            "row_count",
            f"greatest(low, mean_price - {threshold}) AS low",
            f"least(high, mean_price + {threshold}) AS high",
            "kept_rows AS rows_before",
            "mean_price AS last_mean",
        )
    return reduce(DataFrame.union, converged)
