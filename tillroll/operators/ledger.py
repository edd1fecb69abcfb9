"""Conform orders to the reporting table's schema and upsert corrections into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import readable_date, parse_double, parse_decimal
from tillroll.operators.coercion import date_features
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import top_k_per_group
from tillroll.runtime.execution import prevent_filter_pushdown, stage
from tillroll.schemas import (
    NUMBER_COLUMNS,
    ORDER_COLUMNS,
    SALES_COLUMNS,
    MAX_TEXT_LENGTHS,
)

_TYPED_COLUMNS = ("order_date", *NUMBER_COLUMNS)
_VERSION_EXPR = "struct(sent_at, feed_id)"
_TOO_LONG_CONDITIONS = {
    name: f"char_length({name}) > {length}" for name, length in MAX_TEXT_LENGTHS.items()
}


def conform_to_ledger_schema(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw orders into rows cast to the ledger schema and rows that overflow its types.

    Rejected rows keep their raw values, and `column_at_fault` names the first failing column.
    """
    valid = _with_ledger_values(orders).filter("column_at_fault IS NULL")
    # A cheap prefilter avoids reparsing the many rows that are clearly within limits.
    large_value_conditions = [
        f"abs(try_cast({name} AS DOUBLE)) > 1e7" for name in NUMBER_COLUMNS
    ]
    reject_candidates = orders.filter(
        " OR ".join([*_TOO_LONG_CONDITIONS.values(), *large_value_conditions])
    )
    rejected = _with_ledger_values(reject_candidates).filter(
        "column_at_fault IS NOT NULL"
    )
    return _select_ledger_columns(valid), rejected.select(
        *orders.columns, "column_at_fault"
    )


def validate_messages(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed messages into valid ledger changes and rejected messages with a `reason`."""
    reason = F.expr(
        """CASE WHEN column_at_fault IS NOT NULL THEN concat(column_at_fault, '_does_not_fit')
                WHEN order_id IS NULL THEN 'no_order_id'
                WHEN order_date_typed IS NULL THEN 'no_date'
                WHEN sales_typed IS NULL THEN 'no_sales' END"""
    )
    validated = _with_ledger_values(feed).withColumn("reason", reason)
    return (
        _select_ledger_columns(
            validated.filter("reason IS NULL"), "feed_id", "sent_at"
        ),
        validated.filter("reason IS NOT NULL")
        .select(*feed.columns, "reason")
        .distinct(),
    )


def _with_ledger_values(orders: DataFrame) -> DataFrame:
    parsed = orders.withColumns(
        {f"{name}_value": parse_double(name) for name in NUMBER_COLUMNS}
    )
    typed = parsed.withColumns(
        {
            "order_date_typed": readable_date("order_date"),
            "sales_typed": parse_decimal("sales", "sales_value", 10, 2),
            "profit_typed": parse_decimal("profit", "profit_value", 10, 2),
            "quantity_typed": parse_decimal(
                "quantity", "quantity_value", 10, 0
            ).try_cast("int"),
        }
    )
    overflow_conditions = {
        name: f"{name}_value IS NOT NULL AND {name}_typed IS NULL"
        for name in NUMBER_COLUMNS
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in (_TOO_LONG_CONDITIONS | overflow_conditions).items()
    )
    typed_columns = [f"{name}_typed" for name in _TYPED_COLUMNS]
    validated = typed.selectExpr(
        *orders.columns, *typed_columns, f"CASE {when_clauses} END AS column_at_fault"
    )
    return prevent_filter_pushdown(validated, [*typed_columns, "column_at_fault"])


def _select_ledger_columns(validated: DataFrame, *leading_columns: str) -> DataFrame:
    select_exprs = [
        f"{name}_typed AS {name}" if name in _TYPED_COLUMNS else name
        for name in ORDER_COLUMNS
    ]
    return date_features(validated.selectExpr(*leading_columns, *select_exprs))


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per order by `sent_at`, breaking ties by highest `feed_id`."""
    newest_first = [F.desc("sent_at"), F.desc("feed_id")]
    return top_k_per_group(messages, ["order_id"], newest_first, 1, "_version").drop(
        "_version"
    )


def with_null_version(ledger: DataFrame) -> DataFrame:
    """Convert ledger rows to the change schema with a null version, which any message supersedes."""
    return ledger.selectExpr(
        "bigint(NULL) AS feed_id",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        *SALES_COLUMNS,
    )


def filter_newer_versions(versions: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the versions whose order has no equal or newer version in `existing`."""
    is_stale = F.expr(f"order_id = rival_id AND {_VERSION_EXPR} <= rival_version")
    return versions.join(_select_version_keys(existing), is_stale, "left_anti")


def filter_superseded(
    existing: DataFrame, versions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return existing rows superseded by `versions`, or the remaining rows with `left_anti`."""
    is_superseded = F.expr(
        f"order_id = rival_id AND (feed_id IS NULL OR {_VERSION_EXPR} < rival_version)"
    )
    return existing.join(_select_version_keys(versions), is_superseded, how)


def _select_version_keys(df: DataFrame) -> DataFrame:
    feed_rows = df.filter("feed_id IS NOT NULL")
    return feed_rows.selectExpr(
        "order_id AS rival_id", f"{_VERSION_EXPR} AS rival_version"
    )


def merge_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the ledger, replacing all rows of an order with its latest version."""
    latest = stage(latest_versions(changes).select(ledger.columns))
    unchanged = join_lookup(
        ledger, latest.select("order_id"), ["order_id"], "left_anti"
    )
    return latest.unionByName(unchanged)
