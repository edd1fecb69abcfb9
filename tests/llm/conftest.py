import base64
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from tillroll.llm.byte_bpe import SPLIT_PATTERN
from tillroll.llm.jobs import RANK_FILE, load_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="session")
def expected_ids(tokenizer):
    """Return an independent reference encoder (tiktoken) for the same vocabulary."""
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="session")
def medium_texts(medium_dir) -> dict[int, str]:
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))
