"""Run Python functions over Arrow batches of bounded size.

Spark's default batch size assumes small rows. These functions lower
`spark.sql.execution.arrow.maxBytesPerBatch` to `BATCH_BYTES` unless the session already sets it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 4 * 1024**2
BATCH_ROWS = 4096
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = Iterable[tuple]


def make_batch_udf(
    spark: SparkSession, transform_factory: Callable[[], Callable], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF with per-task initialisation.

    `transform_factory` returns a function that maps an Arrow array to one value per row.
    """
    _set_default_batch_limit(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            yield pa.array(transform(batch), arrow_type)

    # Mark as nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    return F.arrow_udf(run, result_type).asNondeterministic()


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each partition through `transform`, which takes and yields tuples."""
    _set_default_batch_limit(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    binary_indices = [
        index
        for index, field in enumerate(arrow_schema)
        if pa.types.is_binary(field.type)
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in batch_rows(transform(rows), binary_indices):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[tuple, Rows], Rows],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Call `transform(key, rows)` for every group, streaming its non-key columns.

    Unlike `applyInArrow`, this avoids loading a whole group into memory and the overhead of one
    batch per group.
    """
    n_keys = len(keys)

    def transform_groups(rows: Rows) -> Rows:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from transform(key, (row[n_keys:] for row in group))

    value_columns = [name for name in df.columns if name not in keys]
    partitioned = df.select(*keys, *value_columns).repartition(*keys)
    return map_rows(
        partitioned.sortWithinPartitions(*keys, *order_by), transform_groups, schema
    )


def batch_rows(rows: Rows, blobs: Sequence[int]) -> Iterator[list[tuple]]:
    """Batch rows by row count and by the size of the binary fields at the indices in `blobs`."""
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        for index in blobs:
            size_bytes += len(row[index] or b"")
        if len(batch) == BATCH_ROWS or size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _set_default_batch_limit(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
