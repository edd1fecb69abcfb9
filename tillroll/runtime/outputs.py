"""Helpers for writing and reading job outputs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.runtime import storage
from tillroll.runtime.execution import (
    run_in_parallel,
    create_small_dataframe,
    write_and_read,
)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, or else a scratch folder that is deleted on application exit."""
    return output_dir or storage.create_scratch_folder(spark)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Concurrently overwrite `<folder>/<name>` with each table and read the tables back."""
    writes = [
        partial(write_and_read, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(spark, writes)))


def replace_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Overwrite a table, keeping the old rows available to readers until the write commits.

    A static overwrite clears the folder before the job starts. Dynamic partition overwrite swaps
    data only on commit, so all rows go into one partition. An empty `df` leaves the old rows.
    """
    writer = df.selectExpr("*", "'current' AS edition").write.partitionBy("edition")
    writer.save(path, file_format, "overwrite", partitionOverwriteMode="dynamic")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if `path` does not exist."""
    return read_parquet_folders(
        spark, [path] if storage.exists(spark, path) else [], schema
    )


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read zero or more Parquet folders into a single DataFrame."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
