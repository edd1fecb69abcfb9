"""Convert a stream of order versions into a changelog of inserts and retractions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SENT_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
_RANK_DIGITS = 16


def build_version_changelog(versions: DataFrame) -> DataFrame:
    """Emit an order's new latest version with `sign` 1 and the superseded one with `sign` -1.

    `versions` must have `order_id`, `sent_at` and `feed_id`; its other columns are emitted with
    `sign`. The state store has one entry per order, listing its versions and their batch
    timestamps. A micro-batch updates only the entries for its orders. Use update output mode.
    """
    payload_schema = versions.drop("order_id", "sent_at", "feed_id").schema
    # Encode each version as one string that sorts by (sent_at, feed_id) to keep the Python simple.
    sort_keys = [
        F.expr(f"lpad(hex({sort_expr} ^ shiftleft(1L, 63)), {_RANK_DIGITS}, '0')")
        for sort_expr in (_SENT_MICROS, "feed_id")
    ]
    encoded_version = F.concat(*sort_keys, F.to_json(F.struct(*payload_schema.names)))
    encoded_df = versions.select("order_id", encoded_version.alias("version"))
    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    histories = (
        encoded_df.mapInArrow(_keep_latest_in_batch, encoded_df.schema)
        .selectExpr(
            "order_id", "struct(version, current_timestamp() AS batch) AS arrival"
        )
        .groupBy("order_id")
        .agg(F.collect_list("arrival").alias("arrivals"))
    )
    version_changes = histories.selectExpr(
        "array_max(filter(arrivals, a -> a.batch != current_timestamp()).version) AS old",
        "array_max(arrivals.version) AS new",
    ).filter("old IS DISTINCT FROM new")
    changelog = version_changes.selectExpr(
        "stack(2, -1, old, 1, new) AS (sign, version)"
    ).dropna()
    payload = F.from_json(
        F.substr("version", F.lit(len(sort_keys) * _RANK_DIGITS + 1)), payload_schema
    )
    return changelog.select("sign", payload.alias("content")).select(
        "sign", "content.*"
    )


def _keep_latest_in_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep each order's latest version per Arrow batch, a map-side step to limit hot-key skew."""
    for batch in batches:
        latest = (
            pa.table(batch).group_by("order_id", False).aggregate([("version", "max")])
        )
        yield from latest.rename_columns(batch.column_names).to_batches()
