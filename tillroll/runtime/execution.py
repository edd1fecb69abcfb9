"""Shared Spark execution helpers: staging, concurrent actions and bounded collects."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql.types import StructType

from tillroll.runtime import storage

MAX_CONCURRENT_JOBS = 8

_STAGE_OWNER: ContextVar[ExitStack] = ContextVar("stage_owner")


class TooManyRowsError(ValueError):
    """Raised when a result that must fit in a single process exceeds its row limit."""


def write_and_read(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `frame` and read it back."""
    frame.write.parquet(path, "overwrite", compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet in the shared scratch folder and read it back.

    Staging survives executor loss, truncates the lineage and lets later scans prune columns.
    The files are deleted when the enclosing `releasing_stages` exits, or else on application exit.
    """
    return write_and_read(frame, stage_folder(frame.sparkSession))


def stage_folder(spark: SparkSession) -> str:
    cleanup_stack = _STAGE_OWNER.get(None)
    if cleanup_stack is None:
        return storage.create_scratch_folder(spark)
    return cleanup_stack.enter_context(storage.temporary_folder(spark))


@contextmanager
def releasing_stages() -> Iterator[None]:
    """Delete the data staged by a block or decorated job on exit. Write results before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_STAGE_OWNER.reset, _STAGE_OWNER.set(cleanup_stack))
        yield


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staged data when the block exits."""
    with storage.temporary_folder(frame.sparkSession) as folder:
        yield write_and_read(frame, folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist an aggregate or a micro-batch for the duration of the block.

    This is cheaper than `staged`. The lineage is preserved, so lost partitions are recomputed.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def prevent_filter_pushdown(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expensive expressions behind `columns`.

    Catalyst pushes a filter through a projection by inlining each column's expression at every
    reference. It cannot push one through a generator, even one that yields a single row.
    """
    other_columns = [f"`{name}`" for name in frame.columns if name not in columns]
    barrier_df = frame.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )
    return barrier_df.selectExpr(*[f"`{name}`" for name in frame.columns])


def repartition_and_group(frame: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group small, compute-heavy data that Spark would coalesce into one task."""
    num_partitions = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(num_partitions, *keys).groupBy(*keys)


def chunk_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Group a task's batches into chunks of at least `min_rows` rows. The last may be smaller."""
    chunk, chunk_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_rows += len(batch)
        if chunk_rows >= min_rows:
            yield chunk
            chunk, chunk_rows = [], 0
    if chunk_rows:
        yield chunk


def run_in_parallel(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, scheduler pool and `releasing_stages` scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooManyRowsError` if they exceed `limit`."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"found more than {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table([pa.array(values) for values in columns], names=struct_type.names)
    return spark.createDataFrame(table, struct_type)
