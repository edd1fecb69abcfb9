"""Corpus pipeline: language filter, exact and near deduplication, decontamination, BPE encoding.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the
last return a subset of their input rows unchanged; see the operators' docstrings for edge cases.
Each result is written as Parquet to shared storage before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jobs import load_tokenizer, read_corpus_table
from tillroll.llm.language_id import fit_language_model, filter_by_language
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.support.documents import text_bytes
from tillroll.llm.support.staging import store
from tillroll.runtime import storage
from tillroll.runtime.execution import releasing_stages


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a language found in the labelled documents.

    Texts that are null, contain no letters or have no majority language are dropped. Unlabelled
    documents can still pass, but if no document is labelled the model has no known languages.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a `benchmark` item, allowing an edit distance of up to 5%."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token count, token ids, and whether they decode to the original text."""
    return byte_bpe.encode_and_decode(docs, load_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text_bytes()).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the final materialised result.

    Stages alternate between two scratch directories, so at most two copies of the corpus exist.
    """
    scratch_dirs = [storage.create_scratch_folder(spark) for _ in range(2)]
    docs = read_corpus_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(PIPELINE_STAGES):
        with releasing_stages():
            docs = store(stage(spark, docs, sf_dir), scratch_dirs[stage_index % 2])
    return docs
