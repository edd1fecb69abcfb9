"""Exact deduplication by deterministic naming, with built-in functions only.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks, and only those, the same
integer name. Pairs of neighbouring names are then named in the same way, level by level, until one
name is left for each document. Two texts are equal exactly if they end at the same level with the
same name. Hashes decide where a value is sorted, never whether two values are equal. See Karp,
Miller and Rosenberg, "Rapid identification of repeated patterns in strings, trees and arrays".
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_with_doc_key,
    select_one_per_key,
    text_bytes,
)
from tillroll.llm.support.grouping import input_partition_id, with_group_summary
from tillroll.llm.support.staging import stage
from tillroll.operators.ranking import top_k

BLOCK_BYTES = 1024
SORT_BUCKETS = 2**28
# Values that fill many rows are found in a sample and named from a dictionary of bounded size.
SAMPLE_ONE_IN = 32
FREQUENT_IN_SAMPLE = 4
DICTIONARY_BYTES = 32 * 1024**2

_DOCUMENT = [*DOC_KEY_COLUMNS, "doc_id"]


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`. Of byte-identical texts, the largest id stays.

    Null and empty texts form one group. `group_size` counts rows. A null id loses to any other,
    and stays if its group has no other. All copies of a repeated row are marked alike. The
    package's rules cover other columns.
    """
    verdicts = _compute_dedup_results(docs, block_bytes).select(
        *DOC_KEY_COLUMNS, "keep_id", "group_size", "kept"
    )
    return join_results(docs, verdicts)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row, unchanged, for every different text: one that `mark_exact_duplicates` keeps."""
    return select_one_per_key(
        docs, _compute_dedup_results(docs, block_bytes).filter("kept")
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document its `KEY`, `doc_id`, `n_rows` and the identity `(level, name)` of its text.

    The text is shuffled once. A document leaves as soon as it has a single name, so each level is
    about half the size of the one before. Names mean nothing outside one call.
    """
    if block_bytes < 1:
        raise ValueError("a block needs at least one byte")
    levels = [
        stage(_assign_value_ids(_split_into_blocks(docs, block_bytes), block_bytes))
    ]
    while not (unfinished := levels[-1].filter("n_names > 1")).isEmpty():
        levels.append(
            stage(_assign_value_ids(_pair_adjacent_ids(unfinished), value_bytes=16))
        )
    finished = [
        names.filter("n_names = 1").withColumn("level", F.lit(level))
        for level, names in enumerate(levels)
    ]
    identities = reduce(DataFrame.union, finished).groupBy(*_DOCUMENT, "level", "name")
    return identities.agg(F.sum("n_rows").alias("n_rows"))


def _compute_dedup_results(docs: DataFrame, block_bytes: int) -> DataFrame:
    summary = [F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size")]
    identities = stage(assign_text_ids(docs, block_bytes))
    groups = with_group_summary(
        identities, ["level", "name"], summary, spread_by=DOC_KEY_COLUMNS
    )
    return groups.withColumn("kept", F.expr("doc_id <=> keep_id"))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    n_blocks = f"int(greatest(ceil(length(bytes) / {block_bytes}), 1))"
    return (
        select_with_doc_key(docs, "doc_id", text_bytes().alias("bytes"))
        .selectExpr("*", f"explode(sequence(0, {n_blocks} - 1)) AS position")
        .selectExpr(
            *_DOCUMENT,
            "position",
            f"{n_blocks} AS n_names",
            "1L AS n_rows",
            f"substring(bytes, position * {block_bytes} + 1, {block_bytes}) AS value",
        )
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Join each name at an even position with the next one, or with null at the end."""
    halved = F.expr("position >> 1 AS position"), F.expr(
        "(n_names + 1) >> 1 AS n_names"
    )
    sided = names.withColumn("is_left", F.expr("position % 2 = 0"))
    return sided.groupBy(*_DOCUMENT, *halved).agg(
        F.expr("sum(n_rows) FILTER (WHERE is_left) AS n_rows"),
        F.struct(
            F.expr("max(name) FILTER (WHERE is_left) AS left_name"),
            F.expr("max(name) FILTER (WHERE NOT is_left) AS right_name"),
        ).alias("value"),
    )


def _assign_value_ids(items: DataFrame, value_bytes: int) -> DataFrame:
    """Replace `value` by `name`: its rank among the sorted values of its bucket, and the bucket.

    A frequent value would overfill its bucket. It takes a negative name from the dictionary
    instead, and its rows pass through the shuffle without their value, evenly spread.
    """
    sampled = items.filter(F.rand(seed=0) * SAMPLE_ONE_IN < 1).groupBy("value").count()
    frequent = top_k(
        sampled.filter(F.col("count") >= FREQUENT_IN_SAMPLE),
        [F.desc("count"), F.asc("value")],
        max(DICTIONARY_BYTES // (value_bytes + 64), 1),
        "entry",
    )
    is_rare = F.col("entry").isNull()
    place = F.xxhash64(*DOC_KEY_COLUMNS, "position", input_partition_id())
    route = F.when(is_rare, F.xxhash64("value")).otherwise(place)
    routed = items.join(
        F.broadcast(frequent.drop("count")), "value", "left"
    ).withColumns(
        {
            "bucket": F.pmod(route, F.lit(SORT_BUCKETS)),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    name = F.coalesce(-F.col("entry"), rank * SORT_BUCKETS + F.col("bucket"))
    return routed.select(
        *_DOCUMENT, "position", "n_names", "n_rows", name.alias("name")
    )
