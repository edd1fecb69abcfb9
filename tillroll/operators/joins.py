"""Skew-aware joins between order rows and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.runtime.execution import stage

BROADCAST_BYTES = 32 * 1024**2
# A hot key gets one salt value per ROWS_PER_SALT rows. The hot key list is broadcast, and its limit
# is high enough to cover every hot key in a trillion-row table.
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 1_000_000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized `lookup` with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if its estimated size is small enough, which avoids shuffling `rows`.
    Otherwise the hot keys in `rows` are salted, and only the lookup rows for those keys are
    replicated.
    """
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(join_keys), how)

    key_hash = F.xxhash64(*join_keys).alias("_key")
    salt_counts = rows.groupBy(key_hash).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salt")
    )
    hot_keys = F.broadcast(
        stage(
            salt_counts.filter("_salt > 1").orderBy(F.desc("_salt")).limit(MAX_HOT_KEYS)
        )
    )
    num_salts = F.coalesce("_salt", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            df.select("*", key_hash).join(hot_keys, "_key", "left").drop("_key")
        )
        return with_salt_counts.withColumn("_salt", salt)

    # Salting by partition ID also spreads identical rows and is stable across task retries.
    salted_rows = add_salt(rows, F.spark_partition_id() % num_salts)
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate uncompressed size as a fixed-width slot per field plus string and array contents."""
    size_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, (StringType, ArrayType))
    ]
    row_size_expr = " + ".join([f"{8 * (len(df.columns) + 2)}L", *size_exprs])
    return df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
