import hashlib
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import collect_by_id, create_documents_from_texts, generate_text
from tillroll.llm import byte_bpe, jobs
from tillroll.llm.byte_bpe import Encoder, Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \t\r\n\n and a tail   ",
    "it's we'LL 12345 ½ x²",
    "<|endoftext|> <unk> <s> | || ▁ \x00\x1c\x85\xa0 ",
    "日本語のテキスト 🙂🙃 é ĀāĂ",
    "a" * 5_001,
    generate_text(60_000, 1, "east"),
]
SPLIT_BOUNDARY_CHARS = "    \n\x1c\x85\xa0\u1680\u2003\u3000'st1"
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def test_edge_case_texts_match_reference_and_round_trip(spark, tokenizer, expected_ids):
    docs = create_documents_from_texts(spark, EDGE_CASE_TEXTS)
    two_step_df = byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer)
    for result_df in (two_step_df, byte_bpe.encode_and_decode(docs, tokenizer)):
        assert collect_by_id(result_df, "token_ids", "decoded") == {
            doc_id: (expected_ids(text), (text or "").encode())
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        }


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"])
        | st.sampled_from(SPLIT_BOUNDARY_CHARS)
    )
)
def test_encoder_matches_reference_on_arbitrary_text(encoder, expected_ids, text):
    assert encoder([text.encode()]).to_pylist() == [expected_ids(text)]


def test_encoder_matches_reference_on_full_vocabulary(encoder, tokenizer, expected_ids):
    expected = [
        expected_ids(token.decode(errors="replace")) for token in tokenizer.tokens()
    ]
    assert encoder(tokenizer.tokens()).to_pylist() == expected


def test_pieces_are_scored_by_negative_rank_and_merged_in_rank_order():
    tiny_tokenizer = Tokenizer.from_ranks(
        SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258}
    )
    model = sentencepiece.SentencePieceProcessor(model_proto=tiny_tokenizer.model)
    assert [model.get_score(piece_id) for piece_id in (1, 256, 258)] == [-1, -256, -258]
    assert Encoder(tiny_tokenizer)([b"abc aaa", b""]).to_pylist() == [
        [97, 256, 32, 258, 97],
        [],
    ]


def test_full_cache_does_not_affect_encoding(tokenizer, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 500)
    small_cache_encoder = Encoder(tokenizer)
    for text in (generate_text(50, seed % 3) for seed in range(9)):
        assert small_cache_encoder([text.encode()]).to_pylist() == [expected_ids(text)]


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}, SINGLE_BYTE_RANKS | {b"": 256}],
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Tokenizer.from_ranks(ranks)


def test_invalid_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [256], [-1], [104, None]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(
        encoded_df.coalesce(1), Tokenizer.from_ranks(SINGLE_BYTE_RANKS)
    )
    assert collect_by_id(decoded_df, "decoded") == dict(
        enumerate([b"hi", b"", None, None, None, None])
    )


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(
    spark, medium_dir, medium_texts, expected_ids
):
    def compute_expected_row(text: str) -> tuple:
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    result_df = jobs.token_round_trip(spark, medium_dir)
    expected = {
        doc_id: compute_expected_row(text) for doc_id, text in medium_texts.items()
    }
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )
