"""Read and write bucketed Parquet folders, which Spark joins on the bucket key without a shuffle.

Spark stores bucketing metadata only in its catalog, so each folder is temporarily registered as a
uniquely named external table while the write or scan is planned.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, path: str, bucket_key: str, num_buckets: int) -> None:
    """Write a new folder with one sorted file for each bucket."""
    writer = (
        df.repartition(num_buckets, bucket_key)
        .write.bucketBy(num_buckets, bucket_key)
        .sortBy(bucket_key)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema}) USING parquet LOCATION :path
                CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS""",
            {"path": path},
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillroll_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
