"""Run checkpointed streaming queries that can be stopped at any point and resumed.

Spark replays an unfinished micro-batch with the same batch ID and rows. Every write here is keyed
by batch ID or overwrites its output, so replays are idempotent: no rows are lost or duplicated.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime.execution import cached
from tillroll.runtime.outputs import read_or_empty, replace_table, write_tables

# Messages can arrive arbitrarily late, so state is never evicted; RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamFolder:
    """The checkpoint and output folder of one stream. Reusing the folder resumes the stream.

    Without a trigger `interval`, such as "1 minute", a run processes the available input and
    returns. With one, it polls for new input until it is stopped.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Run the query, calling `process_batch` with each micro-batch and its batch ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with _temporary_conf_defaults(
            self.spark,
            {**STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": parallelism},
        ):
            query = writer.start(checkpointLocation=f"{self.path}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(
        self,
        stream: DataFrame,
        route_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> None:
        """For each micro-batch, append the DataFrames from `route_batch` to their named tables."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                partitions = {
                    f"{name}/batch={batch_id}": df
                    for name, df in route_batch(batch).items()
                }
                write_tables(batch.sparkSession, partitions, self.path)

        self.run(stream, write_batch)

    def publish(
        self,
        totals: DataFrame,
        table_name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite `table_name` with the transformed running totals after each micro-batch."""
        path = f"{self.path}/{table_name}"
        self.run(
            totals, lambda batch, _: replace_table(transform(batch), path), "complete"
        )

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read the current contents of one of the stream's output tables."""
        return read_or_empty(self.spark, f"{self.path}/{table_name}", schema)


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on `key` (must be non-null), however late duplicates arrive.

    Streaming deduplication has no map-side step, so a burst of retries would all be shuffled to
    the one task that owns the key. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = batch[key].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset session configs, just long enough for a query to copy them."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
