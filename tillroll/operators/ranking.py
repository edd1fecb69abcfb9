"""Ranking and top-k operators that never sort an unbounded group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.buckets import sort_prefix
from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import stage

SINGLE_TASK_ROWS = 100_000


def top_k(df: DataFrame, sort_order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Return the first `k` rows in `sort_order`, with a 1-based row number in column `name`."""
    top_rows = df.orderBy(*sort_order).limit(k)
    return top_rows.withColumn(name, F.row_number().over(Window.orderBy(*sort_order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], sort_order: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in column `name`.

    Spark also applies the `row_number` limit map-side, so even the largest group shuffles only
    `k` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(sort_prefix(keys), *keys).orderBy(*sort_order)
    )
    return df.withColumn(name, row_number).filter(f"{name} <= {k}")


def with_rank(
    df: DataFrame, sort_column: str, name: str, descending: bool = False
) -> DataFrame:
    """Rank and sort rows by `sort_column`. Ties share a rank, and null is the lowest value."""
    staged_df = stage(df)
    direction = F.desc if descending else F.asc
    row_count = staged_df.count()
    if row_count <= SINGLE_TASK_ROWS:
        return staged_df.withColumn(
            name, F.rank().over(Window.orderBy(direction(sort_column)))
        )

    # Wrap the value in a struct to make the join null-safe.
    keyed = staged_df.withColumn("_value", F.struct(sort_column))
    value_counts = keyed.groupBy("_value").agg(F.count("*").alias("ties"))
    ranks = _ranks_by_range(
        value_counts, direction("_value"), row_count // SINGLE_TASK_ROWS + 1, name
    )
    return (
        join_lookup(keyed, stage(ranks), ["_value"])
        .select(*staged_df.columns, name)
        .orderBy(name)
    )


def _ranks_by_range(
    value_counts: DataFrame, sort_order: Column, num_partitions: int, name: str
) -> DataFrame:
    """Rank within range partitions, then offset by the row count of all preceding partitions."""
    # Materialize to pin the partition boundaries, which Spark determines by sampling.
    partitioned = value_counts.repartitionByRange(num_partitions, sort_order)
    staged_df = stage(partitioned.withColumn("part", F.spark_partition_id()))
    partition_sizes = dict(staged_df.groupBy("part").sum("ties").collect())
    start_ranks = list(
        accumulate(
            (partition_sizes.get(part, 0) for part in range(num_partitions)), initial=1
        )
    )
    preceding_rows = F.sum("ties").over(
        Window.partitionBy("part").orderBy(sort_order)
    ) - F.col("ties")
    rank = F.get(F.lit(start_ranks), "part") + preceding_rows
    return staged_df.select("_value", rank.cast("int").alias(name))
