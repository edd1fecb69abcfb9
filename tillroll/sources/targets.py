"""Load targets for the reporting table."""

import logging
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.runtime import storage

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "retail_sales_db"
DEFAULT_TABLE = "retail_sales"


@dataclass(frozen=True)
class FolderTarget:
    """A Parquet table at `<folder>/retail_sales`. Nothing else in the folder is modified."""

    folder: str

    def replace(self, sales: DataFrame) -> None:
        sales.write.parquet(f"{self.folder}/{DEFAULT_TABLE}", "overwrite")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.CLEAN_SALES_SCHEMA).parquet(
            f"{self.folder}/{DEFAULT_TABLE}"
        )


@dataclass(frozen=True)
class CatalogTarget:
    """A table in the session catalog: external if `path` is set, otherwise managed."""

    name: str
    path: str | None = None

    def replace(self, sales: DataFrame) -> None:
        options = {"path": self.path} if self.path else {}
        sales.write.saveAsTable(
            self.name, format="parquet", mode="overwrite", **options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class JdbcTarget:
    """A table in a SQL database. The JDBC driver must be on Spark's classpath."""

    url: str = field(repr=False)
    table: str = DEFAULT_TABLE
    connections: int = 16
    rows_per_insert: int = 10_000

    def replace(self, sales: DataFrame) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.rows_per_insert),
        }
        sales.write.jdbc(self.url, self.table, mode="overwrite", properties=options)

    def read(self, spark: SparkSession) -> DataFrame:
        partition_options = {
            "column": "order_month",
            "lowerBound": 1,
            "upperBound": 13,
            "numPartitions": 12,
        }
        return spark.read.jdbc(self.url, self.table, **partition_options)


Target = FolderTarget | CatalogTarget | JdbcTarget


def parse_target(spec: str | None) -> Target | None:
    """Parse `jdbc:<url>`, `table:<name>` or a folder path. Return None for an empty `spec`."""
    if not spec:
        return None
    if spec.startswith("jdbc:"):
        return JdbcTarget(spec)
    if spec.startswith("table:"):
        return CatalogTarget(spec.removeprefix("table:"))
    return FolderTarget(spec)


def overwrite_sales_table(sales: DataFrame, target: Target | None) -> None:
    """Overwrite the target with cleaned sales, or log a warning if no target is configured."""
    if target is None:
        log.warning("No reporting table is set, so the table load is skipped.")
        return
    target.replace(sales.select(*schemas.SALES_COLUMNS))


def create_typed_table(
    spark: SparkSession,
    folder: str,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
) -> str:
    """Create the database and typed reporting table if missing; return the qualified table name.

    Raises `FileExistsError` if the table already exists at a different location, so a load never
    overwrites files outside the `folder` the caller specified.
    """
    column_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schemas.ORDER_LEDGER_SCHEMA)
    }
    column_types |= {
        name: f"varchar({length})" for name, length in schemas.MAX_TEXT_LENGTHS.items()
    }
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    name = f"{database}.{table}"
    folder = storage.absolute_path(spark, folder)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
        {"database": database, "folder": folder},
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :folder",
        {"name": name, "folder": f"{folder}/{table}"},
    )
    table_metadata = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    )
    location = table_metadata.filter("col_name = 'Location'").first().data_type
    if unquote(location) != unquote(f"{folder}/{table}"):
        raise FileExistsError(
            f"The table {name} is kept in {location}, not in {folder}."
        )
    return name
