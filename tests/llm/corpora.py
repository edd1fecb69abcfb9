"""Helpers for building small test corpora. All words and languages are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime.execution import create_small_dataframe

SYLLABLES = {
    "north": ["sk", "ur", "ja", "vik", "ør", "dal", "hei", "m"],
    "south": ["la", "mi", "ño", "ca", "re", "za", "do", "í"],
    "east": ["ши", "ко", "ва", "тр", "ны", "ле", "бо", "я"],
}
# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row salt doc_key doc_tag node root bucket block name value position level first line lines"
    " window part start canonical possible spread verdict_ n_rows count Entry a.b `c`"
).split()


def generate_words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: int, language: str = "north") -> str:
    return " ".join(generate_words(count, seed, language))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def create_documents_from_texts(
    spark: SparkSession, texts: list[str | None], partitions: int = 3
) -> DataFrame:
    return create_documents_df(spark, list(enumerate(texts)), partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
