"""Language identification by cross-parsing.

A text is greedily parsed into the longest phrases found in a language's sample. Encoding a phrase
from an `n`-byte sample takes about log2(n) bits, so phrase count * log2(n) / text bytes gives a
cross-entropy estimate that is comparable across sample sizes. The language with the lowest estimate
is selected. See Ziv and Merhav, "A measure of relative entropy between individual sequences with
application to universal classification" (1993).
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from tillroll.llm.support.documents import text_bytes
from tillroll.llm.support.tasks import Rows, make_batch_udf, map_groups
from tillroll.runtime.execution import collect_at_most

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Block size for vectorised parsing. A block boundary also ends a phrase, which penalises all
# languages equally.
BLOCK_BYTES = 512
# Cost in bits per byte for a language not seen in training.
RAW_BITS = 8

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, cross_entropy: double>"
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and bit cost per phrase for each language, in alphabetical order."""

    languages: list[str]
    automata: list[np.ndarray]
    phrase_bits: list[float]

    def classify(self, texts: list[bytes]) -> list[tuple[str, float, float | None]]:
        """Return the predicted language, score and cross-entropy for each text."""
        normalised = [normalise_text(text) for text in texts]
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        valid_indices = [
            index for index, text in enumerate(normalised) if text and self.languages
        ]
        if valid_indices:
            for index, bits in zip(
                valid_indices, self.bits([normalised[index] for index in valid_indices])
            ):
                best = int(bits.argmin())
                costs = np.append(bits, RAW_BITS * len(normalised[index]))
                score = (
                    np.exp2(costs.min() - bits[best])
                    / np.exp2(costs.min() - costs).sum()
                )
                predictions[index] = (
                    self.languages[best],
                    score,
                    bits[best] / len(normalised[index]),
                )
        return predictions

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Return the bit cost of each normalised, non-empty text (rows) per language (columns)."""
        padded = [
            text + bytes([PADDING]) * (-len(text) % BLOCK_BYTES) for text in texts
        ]
        blocks = (
            np.frombuffer(b"".join(padded), np.uint8).reshape(-1, BLOCK_BYTES).T.copy()
        )
        block_offsets = np.cumsum([0, *map(len, padded[:-1])]) // BLOCK_BYTES
        phrase_counts = [
            count_phrases(automaton, blocks) for automaton in self.automata
        ]
        return (
            np.add.reduceat(np.transpose(phrase_counts), block_offsets)
            * self.phrase_bits
        )


def normalise_text(text: bytes) -> bytes:
    """Lowercase the text, replace ASCII non-letters and surround words with single spaces.

    Returns empty bytes if the text has no letters.
    """
    lowered = text.decode(errors="ignore").lower()
    if not any(map(str.isalpha, lowered)):
        return b""
    return b" ".join(
        [b"", *lowered.encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def fit_language_model(
    labelled_docs: DataFrame, sample_rows: int = 384, passage_bytes: int = 384
) -> LanguageModel:
    """Fit a model using only `text` and `lang`, skipping rows with no label or no letters.

    Each language's sample is limited to one passage of up to `passage_bytes` bytes from each of up
    to `sample_rows` distinct texts. Texts and passages are selected by text hash, so duplicates
    count once and the result is independent of partitioning and row order. Raises an error if
    there are more than `MAX_LANGUAGES` labels.
    """
    start = f"int(pmod(draw >> 20, greatest(octet_length(text) - {passage_bytes}, 0) + 1)) + 1"
    passages = (
        labelled_docs.selectExpr("string(lang) AS lang", "string(text) AS text")
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text"))
        .selectExpr(
            "lang",
            "draw",
            f"substring(binary(text), {start}, {passage_bytes}) AS passage",
        )
        .groupBy("lang", F.pmod("draw", F.lit(sample_rows)))
        .agg(F.min_by("passage", "draw").alias("passage"))
        .select("lang", "passage")
    )
    models = map_groups(
        passages, ["lang"], _fit_language, "lang string, bits double, edges binary"
    )
    rows = sorted(collect_at_most(models, MAX_LANGUAGES, "languages"))
    automata = [np.frombuffer(row.edges, np.int32).reshape(-1, 3) for row in rows]
    return LanguageModel(
        [row.lang for row in rows], automata, [row.bits for row in rows]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `cross_entropy` (bits per byte), based only on the full text.

    The score is the predicted language's normalised likelihood, from 0 to 1. Normalisation includes
    an unknown-language baseline, so text in an unseen script scores near 0. Ties are broken
    alphabetically. If the text is null or has no letters, or the model is empty, the result is
    `und` with score 0 and null entropy. Rows are classified independently without a shuffle, so
    duplicates and null ids do not affect the result.
    """
    output_columns = ["lang_pred", "score", "cross_entropy"]
    predictions = docs.withColumn("lang_pred", _predict_language(docs, model))
    return predictions.withColumns(
        {name: F.col("lang_pred")[name] for name in output_columns}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return unchanged rows classified in `languages` (default: any) with score >= `min_score`."""
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    predictions = docs.select(
        F.struct("*").alias("row"), _predict_language(docs, model).alias("verdict")
    )
    is_match = F.col("verdict.lang_pred").isin(allowed_languages) & (
        F.col("verdict.score") >= min_score
    )
    return predictions.filter(is_match).select("row.*")


def _fit_language(key: tuple, passages: Rows) -> Rows:
    sample = b"\n".join(sorted({normalise_text(passage) for (passage,) in passages}))
    # Any single byte can be a phrase, so the cost is at least eight bits even for a short sample.
    yield key[0], math.log2(len(sample) + 256), build_automaton(sample).tobytes()


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))

    def init_task():
        return lambda texts: LanguageModel(**model_broadcast.value).classify(
            texts.to_pylist()
        )

    return make_batch_udf(docs.sparkSession, init_task, _PREDICTION_SCHEMA)(
        text_bytes()
    )
