"""Salted joins that attach per-key values to rows, regardless of key skew.

Every row is assigned a salt. The per-key values are replicated once for each salt that occurs with
their key, which is once for most keys, and joined on key and salt. The number of salts equals the
number of shuffle partitions, so even a hot key covering the whole table is distributed across all
tasks. No sampling or broadcasting is used.

The input `df` is read twice and should be materialised. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_partition_id() -> Column:
    """Return the input partition id, which can separate identical rows and is stable on retry."""
    return F.spark_partition_id().alias("origin")


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    spread_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Return the rows of every group that satisfies `having`, with `aggregations` added.

    `spread_by` names the columns hashed into the salt, which should vary within a group.
    """
    salted = _with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(
        F.collect_set("salt").alias("salt"), *aggregations
    )
    return _join_on_salted_keys(salted, groups.filter(having), keys, "inner")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left hash join `df` to `lookup`, which must have at most one row per key."""
    salted = _with_salt(df, spread_by)
    key_salts = salted.groupBy(*keys).agg(F.collect_set("salt").alias("salt"))
    return _join_on_salted_keys(
        salted, key_salts.hint("shuffle_hash").join(lookup, list(keys)), keys, "left"
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    salt = F.pmod(
        F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    return df.withColumn("salt", salt.cast("int"))


def _join_on_salted_keys(
    salted: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    replicated = lookup.withColumn("salt", F.explode("salt"))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
