"""Order version history with validity intervals (SCD Type 2).

Messages are range-partitioned by order and time, so a skewed order is spread across many tasks.
Window functions run within each partition of an order, then across its per-partition aggregates.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.runtime.execution import stage, staged
from tillroll.schemas import ORDER_COLUMNS

_PARTITION_KEYS = ["order_id", "part"]
_SEQUENCE_COLUMNS = ["sent_at", "feed_id"]


def order_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ledger rows as version 0, plus a version for each message that changes its order.

    Each version is valid over [`valid_from`, `valid_to`), where null means unbounded. An order's
    first message always creates a version. The result does not depend on arrival order.
    """
    versions = _assign_version_numbers(_filter_changed_messages(changes))
    original_end_times = versions.filter("version_no = 1").selectExpr(
        "order_id", "valid_from AS valid_to"
    )
    originals = join_lookup(
        ledger, original_end_times, ["order_id"], "left"
    ).selectExpr(*ORDER_COLUMNS, "0 AS version_no", "valid_to")
    return versions.unionByName(originals, allowMissingColumns=True)


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the reporting table at `timestamp`. Naive timestamps are read as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    ts_literal = f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
    is_valid = f"coalesce(valid_from <= {ts_literal}, true) AND coalesce({ts_literal} < valid_to, true)"
    return history.filter(is_valid).select(*ORDER_COLUMNS)


def _filter_changed_messages(changes: DataFrame) -> DataFrame:
    """Return messages whose `fields` differ from the previous message for the same order."""
    messages = changes.select(
        "order_id", *_SEQUENCE_COLUMNS, F.struct(*ORDER_COLUMNS).alias("fields")
    )
    partitioned = messages.distinct().repartitionByRange("order_id", *_SEQUENCE_COLUMNS)
    # Materialize to pin the partition boundaries, which Spark determines by sampling.
    with staged(partitioned.withColumn("part", F.spark_partition_id())) as staged_df:
        last_fields = F.max_by("fields", F.struct(*_SEQUENCE_COLUMNS))
        prev_partition_fields = F.lag(last_fields).over(
            Window.partitionBy("order_id").orderBy("part")
        )
        carryover = (
            staged_df.groupBy(*_PARTITION_KEYS)
            .agg(prev_partition_fields.alias("inherited"))
            .dropna()
        )
        prev_row_fields = F.lag("fields").over(
            Window.partitionBy(*_PARTITION_KEYS).orderBy(*_SEQUENCE_COLUMNS)
        )
        prev_fields = F.coalesce(prev_row_fields, "inherited").alias("previous")
        with_previous = staged_df.join(carryover, _PARTITION_KEYS, "left").select(
            *staged_df.columns, prev_fields
        )
        return stage(with_previous.filter("NOT fields <=> previous").drop("previous"))


def _assign_version_numbers(changed_messages: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("order_id").orderBy("part")
    partition_stats = changed_messages.groupBy(*_PARTITION_KEYS).agg(
        (F.sum(F.count("*")).over(order_window) - F.count("*")).alias(
            "versions_before"
        ),
        F.lead(F.min("sent_at")).over(order_window).alias("next_piece_from"),
    )
    partition_window = Window.partitionBy(*_PARTITION_KEYS).orderBy(*_SEQUENCE_COLUMNS)
    version_no = F.col("versions_before") + F.row_number().over(partition_window)
    return stage(
        changed_messages.join(partition_stats, _PARTITION_KEYS).select(
            "fields.*",
            version_no.cast("int").alias("version_no"),
            "feed_id",
            F.col("sent_at").alias("valid_from"),
            F.coalesce(
                F.lead("sent_at").over(partition_window), "next_piece_from"
            ).alias("valid_to"),
        )
    )
