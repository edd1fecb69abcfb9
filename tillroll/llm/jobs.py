"""Corpus processing jobs. Each reads `<data_dir>/<table>.parquet` and returns per-row results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe
from tillroll.llm.decontamination import mark_contaminated
from tillroll.llm.exact_dedup import mark_exact_duplicates
from tillroll.llm.language_id import fit_language_model, identify_languages
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.minhash import JaccardSimilarity
from tillroll.llm.near_dedup import mark_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_substrings
from tillroll.llm.support.documents import text_bytes
from tillroll.llm.training_shards import write_training_shards
from tillroll.runtime.outputs import resolve_output_folder
from tillroll.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def load_tokenizer(tokenizer_dir: str | None = None) -> byte_bpe.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return byte_bpe.Tokenizer.from_rank_file(f"{resolved_dir}/{RANK_FILE}")


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as shuffled shards of 2,048-token sequences; return one row per sequence."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer = load_tokenizer(tokenizer_dir)
    return write_training_shards(
        docs, tokenizer, resolve_output_folder(spark, output_dir)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of the ids and bytes."""
    docs = read_corpus_table(spark, data_dir)
    tokenizer = load_tokenizer(tokenizer_dir)
    return byte_bpe.encode_and_decode(docs, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training for evaluation."""
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by at least 80% Jaccard similarity on four-word shingles."""
    marked = mark_near_duplicates(
        read_corpus_table(spark, data_dir), JaccardSimilarity(shingle_words=4)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen three-line windows removed."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing previously seen 100-byte substrings."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeated_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and edit distances."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    marked = mark_contaminated(read_corpus_table(spark, data_dir), benchmark)
    return marked.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    marked = mark_exact_duplicates(
        read_corpus_table(spark, data_dir).withColumn(
            "text_sha256", F.sha2(text_bytes(), 256)
        )
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
