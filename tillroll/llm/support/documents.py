"""Derive document keys and join per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.staging import stage

# Composite key that identifies a document and defines the document sort order.
DOC_KEY_COLUMNS = ["doc_key", "doc_tag"]
DOC_KEY_SCHEMA = "doc_key long, doc_tag long"
_NULL_ID_SENTINEL = 2**63 - 1


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `DOC_KEY_COLUMNS`, then `columns`. The tag only distinguishes rows sharing an id."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    doc_tag = F.xxhash64(text_bytes())
    return docs.select(doc_key.alias("doc_key"), doc_tag.alias("doc_tag"), *columns)


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffled hash join between narrow per-document results and the texts.

    This avoids sorting the texts. It also stops Spark from broadcasting a table that grows with the
    corpus just because its compressed size is small. Only duplicates of a single row can skew a
    partition of this join, and adaptive query execution splits such partitions.
    """
    return results.hint("shuffle_hash")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `docs` to `results`, which must have at most one row per document key."""
    result_columns = [name for name in results.columns if name not in DOC_KEY_COLUMNS]
    input_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in result_columns
    ]
    return (
        _pack_input_columns(docs)
        .join(hint_shuffle_hash(results), DOC_KEY_COLUMNS, "left")
        .select(*input_columns, *result_columns)
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `excluded_keys`."""
    return (
        _pack_input_columns(docs)
        .join(
            hint_shuffle_hash(excluded_keys.select(*DOC_KEY_COLUMNS)),
            DOC_KEY_COLUMNS,
            "anti",
        )
        .select("row.*")
    )


def select_one_per_key(docs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return one row of `docs` per key in `key_counts`, where `n_rows` is the key's row count."""
    key_counts = stage(key_counts.select(*DOC_KEY_COLUMNS, "n_rows"))
    packed = _pack_input_columns(docs)
    unique = packed.join(
        hint_shuffle_hash(key_counts.filter("n_rows = 1")), DOC_KEY_COLUMNS, "semi"
    )
    # Grouping directly by the join keys would reuse the join's partitioning and prevent skew splits.
    deduplicated = (
        packed.join(
            hint_shuffle_hash(key_counts.filter("n_rows > 1")), DOC_KEY_COLUMNS, "semi"
        )
        .groupBy(F.struct(*DOC_KEY_COLUMNS))
        .agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return unique.select("row.*").union(deduplicated.select("row.*"))


def _pack_input_columns(docs: DataFrame) -> DataFrame:
    """Pack the input columns into one struct to avoid column name collisions."""
    return select_with_doc_key(docs, F.struct("*").alias("row"))
