"""Read order exports, inferring the file format from the path."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.runtime import storage
from tillroll.runtime.execution import create_small_dataframe
from tillroll.sources import csv_files

log = logging.getLogger(__name__)


def read_orders(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read raw orders from a file or folder: as Parquet if it ends in `.parquet`, else as CSV.

    Malformed CSV lines trigger a warning and are written to `quarantine_dir` (a scratch folder by
    default). With `multi_line`, records may span lines and any malformed record raises an error.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.RAW_ORDERS_SCHEMA).parquet(path)
    if multi_line:
        return csv_files.read_multi_line(spark, path)
    return csv_files.scan_uploads(
        spark, path, quarantine_dir or storage.create_scratch_folder(spark)
    )


def read_orders_or_empty(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Like `read_orders`, but return an empty DataFrame if `path` does not exist."""
    if not storage.exists(spark, path):
        log.warning("There is no order export at %s.", path)
        return create_small_dataframe(spark, [], schemas.RAW_ORDERS_SCHEMA)
    return read_orders(spark, path, quarantine_dir, multi_line)
