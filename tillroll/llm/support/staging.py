"""Stage intermediate tables in shared storage with minimal disk usage.

A staged table survives executor loss, so its upstream shuffle files are no longer needed. These
are large for corpus-sized inputs, so Spark is configured to delete them when the write finishes.
Skew join optimisation is also forced, even where it adds a shuffle downstream.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillroll.runtime import storage
from tillroll.runtime.execution import stage_folder, write_and_read

_ON_WHILE_WRITING = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.adaptive.forceOptimizeSkewedJoin",
)


def store(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `frame` and read it back."""
    conf = frame.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _ON_WHILE_WRITING}
    for key in original_conf:
        conf.set(key, "true")
    try:
        return write_and_read(frame, path, compression="zstd")
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def stage(frame: DataFrame) -> DataFrame:
    """Materialise `frame`, keeping its files until `releasing_stages` exits or the session ends."""
    return store(frame, stage_folder(frame.sparkSession))


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise `frame` and delete its files when the context exits."""
    with storage.temporary_folder(frame.sparkSession) as folder:
        yield store(frame, folder)
