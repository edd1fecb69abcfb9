"""Bucketing and hashing expressions that need no prior pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to log2(|x|) to make it positive for the smallest double, 2 ** -1074.
_EXPONENT_BIAS = 1076


def log_scale_bucket(column: str, buckets_per_doubling: int) -> Column:
    """Return an order-preserving log-scale bucket id, with a separate bucket for zero.

    Doubles span about 2,100 powers of two per sign, which bounds the number of buckets.
    """
    magnitude_sql = (
        f"floor((log2(abs(`{column}`)) + {_EXPONENT_BIAS}) * {buckets_per_doubling})"
    )
    return F.expr(
        f"IF(`{column}` = 0, 0, bigint(signum(`{column}`)) * {magnitude_sql})"
    )


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a seeded 64-bit hash of the columns.

    `xxhash64` skips nulls, so null flags are hashed too: (null, 'a') must differ from ('a', null).
    """
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return F.expr(f"xxhash64({seed}L, {hash_inputs})")


def sort_prefix(columns: Sequence[str]) -> Column:
    """Return a hash key to prepend to `columns` for sort-based grouping.

    Spark's sorter is fast only if the first eight bytes of the first key differ, and order ids
    share a common prefix. Adding a hash of the keys does not change the groups.
    """
    return F.expr(f"xxhash64({', '.join(columns)})")


def uniform_draw(key_column: str, salt: str, seed: int) -> Column:
    """Return a deterministic uniform sample strictly between 0 and 1 for each key and salt."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key_column), 12)
    return (bits + 0.5) / 2.0**52
