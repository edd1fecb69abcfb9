"""Readers for the five input tables, each a file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillroll import schemas
from tillroll.runtime import storage

TABLE_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS_SCHEMA,
    "order_csv_lines": schemas.ORDER_CSV_LINES_SCHEMA,
    "order_ledger": schemas.ORDER_LEDGER_SCHEMA,
    "order_feed": schemas.ORDER_FEED_SCHEMA,
    "score_requests": schemas.SCORE_REQUESTS_SCHEMA,
}

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a restart.
MAX_BYTES_PER_TRIGGER = 512 * 1024**3
# By default, Spark ignores new files with a timestamp over a week older than the latest file seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's files as a stream, picking up new ones as they arrive."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file by glob.
        path = f"{data_dir}/{{{name}}}.parquet"
    return create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(path)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER, maxFileAge=MAX_FILE_AGE
    )
