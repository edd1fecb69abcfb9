"""Byte-level BPE tokenization using a sentencepiece model built directly from a rank file.

Each byte maps to a dedicated character, so every token is a regular sentencepiece piece. A piece's
score is its negated rank, so sentencepiece applies merges in rank order. No training is required.
"""

import base64
import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.documents import text_bytes
from tillroll.llm.support.tasks import make_batch_udf

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHE_BYTES = 16 * 1024**2

_PRE_TOKENS_PER_CALL = 32
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}
# Separator byte that never occurs in UTF-8. It maps to an out-of-vocabulary character, so it
# encodes as the unknown piece and prevents merges across pre-tokens.
_BARRIER = b"\xff"
_WITH_BARRIERS = _BYTE_TO_CHARACTER | {_BARRIER[0]: ord("|")}
# Lookup table of the leading UTF-8 bytes of Unicode whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
# Enum values of sentencepiece's model format.
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


@dataclass(frozen=True)
class Tokenizer:
    """A serialised sentencepiece model of `size` tokens whose piece ids equal their BPE ranks."""

    model: bytes
    size: int

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Tokenizer":
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count from 0 without gaps or repeats")
        if b"" in ranks or any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "the vocabulary must hold every single byte and no empty token"
            )
        return cls(_serialise_model_proto(sorted(ranks, key=ranks.get)), len(ranks))

    @classmethod
    def from_rank_file(cls, path: str) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Executors do not need the file."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    def tokens(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return [
            piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")
            for piece in processor.id_to_piece(list(range(self.size)))
        ]


class Encoder:
    """Per-task text encoder that caches the token ids of each distinct word."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        words = _split_into_words(texts)
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._known, words.values]).dictionary_encode()
        n_cached, self._known = len(self._known), dict_encoded.dictionary
        new_ids = self._encode_words(self._known[n_cached:])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return _concat_lists(
            self._known_ids.take(dict_encoded.indices[n_cached:]), words.offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            pre_tokens += self._split(word.decode("utf-8", "replace"))
            offsets.append(len(pre_tokens))
        dict_encoded = pa.array(pre_tokens, pa.binary()).dictionary_encode()
        return _concat_lists(
            self._merge(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        pre_token_list = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        piece_ids = []
        for start in range(0, len(pre_token_list), _PRE_TOKENS_PER_CALL):
            batch = (
                _BARRIER.join(pre_token_list[start : start + _PRE_TOKENS_PER_CALL])
                + _BARRIER
            )
            piece_ids += self._pieces.encode(
                batch.decode("latin-1").translate(_WITH_BARRIERS)
            )
        ids = np.array(piece_ids, np.int32)
        is_token = ids != self._pieces.unk_id()
        return pa.ListArray.from_arrays(
            np.append(0, is_token.cumsum()[~is_token]), ids[is_token]
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids` by encoding each match of the split pattern in order, without a shuffle.

    Special tokens are treated as ordinary text. Null or empty text yields no ids, and invalid
    UTF-8 is replaced with U+FFFD. Ties in merge rank are resolved leftmost first. Rows are encoded
    independently, so null document ids and duplicate rows are allowed.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def init_task():
        encoder = Encoder(Tokenizer(**tokenizer_broadcast.value))
        return lambda texts: encoder(texts.to_pylist())

    encode_udf = make_batch_udf(docs.sparkSession, init_task, "array<int>")
    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def decode(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    tokens_broadcast = encoded_docs.sparkSession.sparkContext.broadcast(
        pa.array(tokenizer.tokens())
    )
    decode_udf = make_batch_udf(
        encoded_docs.sparkSession,
        lambda: partial(_decode_token_ids, tokens_broadcast.value),
        "binary",
    )
    return encoded_docs.withColumn("decoded", decode_udf(F.col("token_ids")))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, so each task needs only one Python worker.

    Also adds `packed_ids`, the ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    output_types = {
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded": "binary",
    }
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (vars(tokenizer), pa.array(tokenizer.tokens()))
    )

    def init_task():
        tokenizer_fields, tokens = tokenizer_broadcast.value
        encoder = Encoder(Tokenizer(**tokenizer_fields))

        def round_trip_batch(texts: pa.Array) -> pa.StructArray:
            id_lists = encoder(texts.to_pylist())
            packed = pa.array(
                [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]
            )
            return pa.StructArray.from_arrays(
                [id_lists, packed, _decode_token_ids(tokens, id_lists)],
                list(output_types),
            )

        return round_trip_batch

    round_trip_udf = make_batch_udf(
        spark, init_task, ", ".join(map(" ".join, output_types.items()))
    )
    results = docs.withColumn("token_ids", round_trip_udf(text_bytes()))
    return results.withColumns(
        {name: F.col("token_ids")[name] for name in output_types}
    )


def _decode_token_ids(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    """Look up and concatenate the token bytes for each list of ids."""
    ids = lists.values
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids, None))
    decoded = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, token_bytes), b"")
    return pc.if_else(lists.is_valid(), decoded, None)


def _split_into_words(texts: Sequence[bytes]) -> pa.ListArray:
    """Split before each space not followed by whitespace. Pre-tokens never span these splits."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)


def _concat_lists(
    lists: pa.ListArray, offsets: Sequence[int] | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _serialise_model_proto(tokens: list[bytes]) -> bytes:
    """Serialise a sentencepiece ModelProto: pieces (1), trainer spec (2), normaliser spec (3)."""
    pieces = [
        _encode_proto_field(1, _token_to_piece(token).encode())
        + _encode_proto_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_proto_field(1, b"<unk>") + _encode_proto_field(3, _UNKNOWN_PIECE)
    )
    trainer_spec = _encode_proto_field(3, _BPE_MODEL) + _encode_proto_field(
        4, len(pieces)
    )
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normaliser_spec = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    piece_fields = b"".join(_encode_proto_field(1, piece) for piece in pieces)
    return (
        piece_fields
        + _encode_proto_field(2, trainer_spec)
        + _encode_proto_field(3, normaliser_spec)
    )


def _encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
