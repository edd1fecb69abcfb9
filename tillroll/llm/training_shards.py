"""Write token ids in training order as binary shards that a trainer reads sequentially.

Documents are encoded in order, each followed by a separator id, and the token stream is split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, its position in training
order. Shard `n` stores a range of slots as raw little-endian integers, so slot `s` maps to a known
file and byte offset, and training can resume from a slot number alone.

    <folder>/shard-00000000.bin ...
    <folder>/index/            one Parquet row per sequence
    <folder>/manifest.json     the `ShardLayout`, written last as the completion marker
"""

import hashlib
import uuid
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import Encoder, Tokenizer
from tillroll.llm.feistel import FeistelPermutation
from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    select_with_doc_key,
    text_bytes,
)
from tillroll.llm.support.grouping import input_partition_id
from tillroll.llm.support.staging import staged, store
from tillroll.llm.support.tasks import Rows, batch_rows, map_rows
from tillroll.runtime import storage
from tillroll.runtime.execution import create_small_dataframe

INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens int,"
    " doc_ids array<long>, sequence_sha256 string"
)
_FRAGMENT_SCHEMA = "slot long, start long, doc_id long, ids binary"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a set of shards."""

    n_tokens: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    separator_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Number of bytes between the starts of consecutive sequences in a shard."""
        return self.sequence_tokens * self.token_bytes


def write_training_shards(
    docs: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str = "epoch-0",
    sequence_tokens: int = 2048,
    shard_sequences: int = 8192,
    passes: int = 2,
) -> DataFrame:
    """Write the shards to `folder`, which must be accessible to executors, and return their index.

    The output is deterministic for given documents and arguments; changing `key` changes the order.
    The first id after the vocabulary separates documents and pads the stream's last sequence,
    whose `n_tokens` excludes the padding. Ids use two bytes if they fit, otherwise four. The write
    is split into `passes` passes, which divides peak shuffle disk usage by that factor.

    Null or empty texts are skipped, and long texts span multiple sequences. Rows are not
    deduplicated. Null ids sort last and other columns are ignored. Empty input produces a manifest
    with no shards. A folder that already contains a complete set is never overwritten.
    """
    if min(sequence_tokens, shard_sequences, passes) < 1:
        raise ValueError("the sizes and the number of passes must be positive")
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds training shards")

    dtype = "<u2" if tokenizer.size < 2**16 else "<u4"
    with staged(_encode_in_order(docs, tokenizer, dtype)) as encoded:
        with_offsets, n_tokens = _with_global_offsets(encoded)
        layout = ShardLayout(
            n_tokens, sequence_tokens, shard_sequences, dtype, tokenizer.size, key
        )
        pass_boundaries = [layout.n_shards * n // passes for n in range(passes + 1)]
        indexes = [
            store(
                _write_shard_range(with_offsets, layout, range(*bounds), folder),
                f"{folder}/index/pass={n}",
            )
            for n, bounds in enumerate(pairwise(pass_boundaries))
        ]
    storage.write_json(spark, f"{folder}/manifest.json", asdict(layout))
    return reduce(DataFrame.union, indexes)


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    if not storage.exists(spark, f"{folder}/manifest.json"):
        raise FileNotFoundError(f"{folder} holds no complete set of training shards")
    return ShardLayout(**storage.read_json(spark, f"{folder}/manifest.json"))


def read_sequences(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Read `(slot, token_ids)` rows in order from `first_slot`, without reading earlier bytes."""
    layout = read_layout(spark, folder)
    uri = storage.qualified_uri(spark, folder)

    def read_shards(shards: Rows) -> Rows:
        file_system, root = FileSystem.from_uri(uri)
        for (shard,) in shards:
            start = max(first_slot, shard * layout.shard_sequences)
            end = min(layout.n_sequences, (shard + 1) * layout.shard_sequences)
            with file_system.open_input_file(get_shard_path(root, shard)) as file:
                for slot in range(start, end):
                    offset = slot % layout.shard_sequences * layout.stride
                    ids = np.frombuffer(
                        file.read_at(layout.stride, offset), layout.dtype
                    )
                    yield slot, ids.astype(np.int32)

    first_shard = first_slot // layout.shard_sequences
    shards = spark.range(
        first_shard,
        layout.n_shards,
        numPartitions=max(layout.n_shards - first_shard, 1),
    )
    return map_rows(shards, read_shards, "slot long, token_ids array<int>")


def get_shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _encode_in_order(docs: DataFrame, tokenizer: Tokenizer, dtype: str) -> DataFrame:
    """Range-partition and encode documents; `start` is the token offset within partition `part`."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tokenizer))
    separator = np.array([tokenizer.size], dtype).tobytes()

    def encode_partition(rows: Rows) -> Rows:
        encoder = Encoder(Tokenizer(**tokenizer_broadcast.value))
        start = 0
        for batch in batch_rows(rows, blobs=[2]):
            partition_ids, doc_ids, texts = zip(*batch)
            for partition_id, doc_id, ids in zip(
                partition_ids, doc_ids, encoder(texts)
            ):
                packed = ids.values.to_numpy().astype(dtype).tobytes() + separator
                yield partition_id, start, len(ids) + 1, doc_id, packed
                start += len(ids) + 1

    sorted_docs = (
        select_with_doc_key(
            docs,
            F.col("doc_id").cast("long"),
            text_bytes().alias("text"),
            input_partition_id(),
        )
        .filter("length(text) > 0")
        .repartitionByRange(*DOC_KEY_COLUMNS, "origin")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    schema = "part int, start long, n_tokens long, doc_id long, ids binary"
    return map_rows(sorted_docs, encode_partition, schema)


def _with_global_offsets(encoded: DataFrame) -> tuple[DataFrame, int]:
    """Convert `start` to a global token offset. Collects one total per partition to the driver."""
    totals = sorted(encoded.groupBy("part").sum("n_tokens").collect())
    *base_offsets, n_tokens = accumulate((total for _, total in totals), initial=0)
    offset_rows = zip((partition_id for partition_id, _ in totals), base_offsets)
    offsets = F.broadcast(
        create_small_dataframe(encoded.sparkSession, offset_rows, "part int, base long")
    )
    with_offsets = encoded.join(offsets, "part").selectExpr(
        "base + start AS start", "doc_id", "ids"
    )
    return with_offsets, n_tokens


def _write_shard_range(
    encoded: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> DataFrame:
    """Return the index rows for `shards`. Evaluating them writes the shards, one per task."""
    fragments = map_rows(
        encoded, partial(_assign_fragment_slots, layout, shards), _FRAGMENT_SCHEMA
    )
    partition_id = F.expr(f"int(slot DIV {layout.shard_sequences} - {shards.start})")
    partitioned = fragments.repartitionById(max(len(shards), 1), partition_id)
    write = partial(
        _write_shards, layout, storage.qualified_uri(encoded.sparkSession, folder)
    )
    return map_rows(
        partitioned.sortWithinPartitions("slot", "start"), write, INDEX_SCHEMA
    )


def _assign_fragment_slots(layout: ShardLayout, shards: range, documents: Rows) -> Rows:
    permute = FeistelPermutation(layout.n_sequences, layout.key)
    for batch in batch_rows(
        _split_at_sequence_boundaries(layout, documents), blobs=[2]
    ):
        slots = permute(
            np.array([start for start, _, _ in batch]) // layout.sequence_tokens
        )
        for slot, fragment in zip(slots.tolist(), batch):
            if slot // layout.shard_sequences in shards:
                yield slot, *fragment


def _split_at_sequence_boundaries(layout: ShardLayout, documents: Rows) -> Rows:
    token_bytes = layout.token_bytes
    seq_len = layout.sequence_tokens
    for start, doc_id, ids in documents:
        for boundary in range(-(start % seq_len), len(ids) // token_bytes, seq_len):
            offset = max(boundary, 0)
            yield start + offset, doc_id, ids[
                offset * token_bytes : (boundary + seq_len) * token_bytes
            ]


def _write_shards(layout: ShardLayout, uri: str, fragments: Rows) -> Rows:
    """Write each shard to a unique temporary path, then rename it. Retries are idempotent."""
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)
    padding = np.full(
        layout.sequence_tokens, layout.separator_id, layout.dtype
    ).tobytes()
    for shard, shard_fragments in groupby(
        fragments, lambda row: row[0] // layout.shard_sequences
    ):
        temp_path = f"{root}/_unfinished-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            for slot, sequence_fragments in groupby(shard_fragments, itemgetter(0)):
                _, starts, doc_ids, id_chunks = zip(*sequence_fragments)
                ids = b"".join(id_chunks)
                file.write(sequence := ids + padding[len(ids) :])
                yield (
                    slot,
                    starts[0] // layout.sequence_tokens,
                    shard,
                    slot % layout.shard_sequences * layout.stride,
                    len(ids) // layout.token_bytes,
                    doc_ids,
                    hashlib.sha256(sequence).hexdigest(),
                )
        file_system.move(temp_path, get_shard_path(root, shard))
