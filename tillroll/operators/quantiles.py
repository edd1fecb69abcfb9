"""Exact quantiles for arbitrarily large inputs.

Spark's exact `percentile` holds all distinct values of a group in one task's memory, so it is
used only for small inputs. Larger inputs are counted in ordered buckets, and only the bucket
containing a target rank is searched, at a finer resolution if it is still too large. No task
sorts more than about `SORT_LIMIT` rows of one group.

The input must be a materialized or cached table with non-null key columns, a finite double
`value` and its frequency, `weight`. Duplicate values are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import log_scale_bucket
from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import stage

SORT_LIMIT = 200_000

# Buckets per power of two in each pass. The first covers all doubles with fewer than SORT_LIMIT
# buckets, and a bucket in the last holds at most about that many distinct doubles.
RESOLUTIONS = (2**5, 2**20, 2**35)


def quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per group with its `value_count` and linearly interpolated `quantiles`."""
    if values.count() <= SORT_LIMIT:
        probabilities_sql = ", ".join(
            f"{probability}D" for probability in probabilities
        )
        return values.groupBy(*keys).agg(
            F.expr("sum(weight) AS value_count"),
            F.expr(
                f"percentile(value, array({probabilities_sql}), weight) AS quantiles"
            ),
        )

    positions = [f"{probability}D * (total - 1)" for probability in probabilities]
    ranks = [
        f"{round_fn}({position}) + 1"
        for position in positions
        for round_fn in ("floor", "ceil")
    ]
    quantile_exprs = []
    for index, position in enumerate(positions):
        low = f"ranked[{2 * index}]"
        high = f"ranked[{2 * index + 1}]"
        fraction = f"({position} - floor({position}))"
        quantile_exprs.append(
            f"IF({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
        )
    return order_statistics(values, keys, ranks).selectExpr(
        *keys,
        "total AS value_count",
        f"array({', '.join(quantile_exprs)}) AS quantiles",
    )


def order_statistics(
    values: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return one row per group with its `total` weight and the value at each rank in `ranked`.

    Ranks are 1-based SQL expressions over `total`, such as `ceil(total / 2)`.
    """
    rank_buckets, candidates = None, values
    max_bucket_size = values.count()
    for resolution in RESOLUTIONS:
        if max_bucket_size <= SORT_LIMIT:
            break
        bucket = log_scale_bucket("value", resolution)
        rank_buckets = stage(
            _locate_rank_buckets(
                candidates, keys, bucket, ranks if rank_buckets is None else None
            )
        )
        max_bucket_size = rank_buckets.selectExpr("coalesce(max(entries), 0)").first()[
            0
        ]
        candidates = join_lookup(
            values.withColumn("bucket", bucket), rank_buckets, [*keys, "bucket"]
        )
    rank_buckets = _locate_rank_buckets(
        candidates, keys, F.col("value"), ranks if rank_buckets is None else None
    )
    return rank_buckets.groupBy(*keys, "total").agg(
        F.expr("sort_array(collect_list(struct(slot, bucket))).bucket AS ranked")
    )


def _locate_rank_buckets(
    candidates: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    ranks: Sequence[str] | None,
) -> DataFrame:
    """Find the bucket containing each target rank, and the relative rank within that bucket.

    Provide `ranks` on the first pass only; afterwards each candidate row carries its target rank.
    """
    group_keys = list(keys) if ranks else [*keys, "total", "slot", "rank"]
    partition_clause = f"PARTITION BY {', '.join(group_keys)}"
    buckets = (
        candidates.groupBy(*group_keys, bucket.alias("bucket"))
        .agg(F.expr("sum(weight) AS weight"), F.expr("count(*) AS entries"))
        .selectExpr(
            "*",
            f"sum(weight) OVER ({partition_clause} ORDER BY bucket) - weight AS below",
        )
    )
    if ranks:
        buckets = buckets.selectExpr(
            "*", f"sum(weight) OVER ({partition_clause}) AS total"
        ).selectExpr("*", f"posexplode(array({', '.join(ranks)})) AS (slot, rank)")
    return buckets.filter("rank > below AND rank <= below + weight").selectExpr(
        *keys, "total", "slot", "rank - below AS rank", "bucket", "entries"
    )
