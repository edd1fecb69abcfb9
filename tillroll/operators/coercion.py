"""Type coercion and renaming for the export's string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import readable_date, parse_double, strict_date
from tillroll.runtime.execution import prevent_filter_pushdown
from tillroll.schemas import NUMBER_COLUMNS, SNAKE_CASE_NAMES


def rename_columns(df: DataFrame) -> DataFrame:
    """Rename export headers such as `Order ID` to the reporting table's column names."""
    return df.toDF(*[SNAKE_CASE_NAMES.get(name, name) for name in df.columns])


def coerce_date(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `order_date`. Unparseable values become null, or fail the job if `strict`."""
    parser = strict_date if strict else readable_date
    return df.withColumn("order_date", parser("order_date"))


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS) -> DataFrame:
    """Parse the columns as doubles. Unparseable values become null."""
    return df.withColumns({name: parse_double(name) for name in columns})


def coerce_orders(
    df: DataFrame, number_columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Parse the date and numeric columns, preventing filter pushdown below the parsing."""
    return prevent_filter_pushdown(
        coerce_numeric(coerce_date(df), number_columns), ["order_date", *number_columns]
    )


def date_features(df: DataFrame) -> DataFrame:
    """Derive `order_year` and `order_month` from the parsed `order_date`."""
    return df.withColumns(
        {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
    )


def date_report(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Report each raw and parsed date with a status of `missing`, `unreadable` or `ok`."""
    raw_dates_df = orders.selectExpr(
        "order_id", "order_date AS date_text", "order_date"
    )
    return date_features(coerce_date(raw_dates_df, strict)).selectExpr(
        "*",
        """CASE WHEN date_text IS NULL THEN 'missing'
                WHEN order_date IS NULL THEN 'unreadable'
                ELSE 'ok' END AS status""",
    )


def number_report(orders: DataFrame) -> DataFrame:
    """Report each row's parsed numbers and how many non-null values failed to parse."""
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in NUMBER_COLUMNS)
    typed_df = coerce_numeric(orders.selectExpr("*", f"{non_null_count} AS written"))
    return typed_df.selectExpr(
        "order_id",
        *NUMBER_COLUMNS,
        f"written - ({non_null_count}) AS unreadable_fields",
    )
