"""Bootstrap confidence intervals for group totals.

Resampling rows would multiply the table size by the number of resamples. A resampled total depends
only on how often each amount is sampled, which is a multinomial draw over the group's histogram.
Spark therefore builds the histograms from all rows, and each is resampled independently.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import log_scale_bucket, row_hash
from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import repartition_and_group, stage

RESAMPLES = 1_000
CONFIDENCE = 0.95
SEED = 42

# Amounts are binned on a log scale by their deviation from the group mean. Bin width is 2% of that
# deviation, so within-bin variance is at most 0.01% of any group's variance.
BINS_PER_DOUBLING = 36

_GROUP = ("dimension", "level_name")


def bootstrap_total_intervals(
    sales: DataFrame,
    dimensions: Sequence[str] = ("region", "category"),
    num_resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Return total sales per non-null group, with confidence bounds `ci_low` and `ci_high`."""
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_bounds(
        total: float,
        min_total: float,
        max_total: float,
        group_seed: int,
        *histogram: np.ndarray,
    ) -> list[float]:
        deltas = _resample_total_deltas(
            *histogram, num_resamples, np.random.default_rng(group_seed)
        )
        bounds = np.clip(total + np.quantile(deltas, quantiles), min_total, max_total)
        # Round off floating-point noise that depends on the order in which bins were summed.
        return [round(float(bound), 4) for bound in bounds]

    @F.pandas_udf("ci_low double, ci_high double")
    def interval_udf(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(compute_bounds, *columns))

    histograms_df = repartition_and_group(
        _compute_bin_moments(sales, dimensions), *_GROUP, "total_sales"
    ).agg(
        F.expr("sum(weight) AS row_count"),
        F.expr("sum(weight) * min(lowest) AS lowest"),
        F.expr("sum(weight) * max(highest) AS highest"),
        F.expr("sort_array(collect_list(struct(mean, variance, weight))) AS bins"),
    )
    group_seed = F.shiftrightunsigned(row_hash(_GROUP, seed), 1)
    histogram_columns = ["bins.weight", "bins.mean", "bins.variance"]
    interval = interval_udf(
        "total_sales", "lowest", "highest", group_seed, *histogram_columns
    )
    return histograms_df.withColumn("ci", interval).select(
        *_GROUP, "row_count", "total_sales", "ci.*"
    )


def _compute_bin_moments(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each bin's weight and moments about the group mean, plus the exact `total_sales`."""
    amount_counts_df = stage(
        sales.unpivot("sales", list(dimensions), *_GROUP)
        .where("sales IS NOT NULL AND level_name IS NOT NULL")
        .groupBy(*_GROUP, "sales")
        .agg(F.expr("count(*) AS weight"))
    )
    group_totals_df = stage(
        amount_counts_df.groupBy(*_GROUP).agg(
            F.expr("double(sum(sales * weight)) AS total_sales"),
            F.expr("sum(weight) AS row_count"),
        )
    )
    mean = "sum(weight * distance) / sum(weight)"
    variance = (
        f"greatest(sum(weight * distance * distance) / sum(weight) - pow({mean}, 2), 0)"
    )
    return (
        join_lookup(amount_counts_df, group_totals_df, _GROUP)
        .selectExpr("*", "double(sales) - total_sales / row_count AS distance")
        .groupBy(
            *_GROUP, "total_sales", log_scale_bucket("distance", BINS_PER_DOUBLING)
        )
        .agg(
            F.expr(f"{mean} AS mean"),
            F.expr(f"IF(count(*) > 1, {variance}, 0) AS variance"),
            F.expr("sum(weight) AS weight"),
            F.expr("double(min(sales)) AS lowest"),
            F.expr("double(max(sales)) AS highest"),
        )
    )


def _resample_total_deltas(
    weights: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    num_resamples: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the difference between each resampled total and the observed total.

    Within-bin variation is modelled as Gaussian noise of the same variance. It is zero when each
    amount has its own bin, and otherwise negligible compared with the between-bin variance.
    """
    sampled_counts = rng.multinomial(
        weights.sum(), weights / weights.sum(), size=num_resamples
    )
    within_bin_noise = np.sqrt(sampled_counts @ variances) * rng.standard_normal(
        num_resamples
    )
    return (sampled_counts - weights) @ means + within_bin_noise
