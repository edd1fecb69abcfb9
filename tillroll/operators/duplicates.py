"""Duplicate detection and deduplication for the raw export.

Rows are duplicates when all nine fields match. Numbers are compared by value, so `3` equals `3.0`.
All other values, including unparseable numbers, are compared as exact strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import sort_prefix
from tillroll.functions.parsing import parse_double
from tillroll.operators.coercion import coerce_date
from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import stage
from tillroll.schemas import NUMBER_COLUMNS, ORDER_COLUMNS

# The comparison columns for each field, which together form the deduplication key.
FIELD_KEYS = {
    name: (f"{name}_value", f"{name}_unreadable") if name in NUMBER_COLUMNS else (name,)
    for name in ORDER_COLUMNS
}
ROW_KEY = tuple(key for keys in FIELD_KEYS.values() for key in keys)


def with_row_key(orders: DataFrame) -> DataFrame:
    """Add the `ROW_KEY` columns: each number's parsed value, or its raw text if unparseable."""
    parsed_df = orders.withColumns(
        {f"{name}_value": parse_double(name) for name in NUMBER_COLUMNS}
    )
    unparsed_exprs = [
        f"IF({name}_value IS NULL, {name}, NULL) AS {name}_unreadable"
        for name in NUMBER_COLUMNS
    ]
    return parsed_df.selectExpr("*", *unparsed_exprs)


def select_typed_columns(
    keyed_df: DataFrame, *extra_columns: str, strict_dates: bool = False
) -> DataFrame:
    """Select the nine typed order columns and any `extra_columns` from rows with a `ROW_KEY`."""
    field_exprs = [f"{keys[0]} AS {name}" for name, keys in FIELD_KEYS.items()]
    return coerce_date(keyed_df.selectExpr(*field_exprs, *extra_columns), strict_dates)


def count_by_row_key(orders: DataFrame) -> DataFrame:
    """Return one row per `ROW_KEY`, with its occurrence count in `copies`."""
    return with_row_key(orders).groupBy(*ROW_KEY).agg(F.expr("count(*) AS copies"))


def distinct_orders(orders: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Deduplicate orders into typed rows, with the occurrence count in `copies`."""
    return select_typed_columns(
        count_by_row_key(orders), "copies", strict_dates=strict_dates
    )


def dedup_rows(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, preserving raw strings, with the occurrence count in `copies`."""
    grouped = with_row_key(orders).groupBy(sort_prefix(ROW_KEY), *ROW_KEY)
    deduped_df = grouped.agg(
        F.expr(f"min(struct({', '.join(NUMBER_COLUMNS)})) AS spelling"),
        F.expr("count(*) AS copies"),
    )
    return deduped_df.select("*", "spelling.*").select(*ORDER_COLUMNS, "copies")


def duplicate_count(counts_df: DataFrame) -> DataFrame:
    """Aggregate the `copies` column into a single row of duplicate statistics."""
    return counts_df.selectExpr(
        "coalesce(sum(copies), 0) AS total_rows",
        "count(*) AS distinct_rows",
        "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        "count_if(copies > 1) AS repeated_groups",
    )


def order_id_conflicts(orders: DataFrame) -> DataFrame:
    """Find order IDs with multiple rows after deduplication and report which columns differ.

    Most IDs are unique. Counting by ID first keeps their rows out of the full-width shuffles.
    """
    id_counts_df = orders.filter("order_id IS NOT NULL").groupBy("order_id").count()
    duplicate_ids_df = stage(id_counts_df.filter("count > 1").select("order_id"))
    versions_df = count_by_row_key(
        join_lookup(orders, duplicate_ids_df, ["order_id"], "left_semi")
    )

    def has_conflict_expr(key: str) -> str:
        return f"min({key}) != max({key}) OR count({key}) NOT IN (0, count(*))"

    conflict_exprs = [
        f"IF({' OR '.join(map(has_conflict_expr, keys))}, '{name}', NULL)"
        for name, keys in FIELD_KEYS.items()
        if name != "order_id"
    ]
    conflicts_df = versions_df.groupBy("order_id").agg(
        F.expr("count(*) AS versions"),
        F.expr("sum(copies) AS raw_rows"),
        F.expr(f"concat_ws(',', {', '.join(conflict_exprs)}) AS differing_columns"),
        F.expr("min(sales_value) AS min_sales"),
        F.expr("max(sales_value) AS max_sales"),
    )
    return conflicts_df.filter("versions > 1")
