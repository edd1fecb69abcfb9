"""A reporting table that supports upserts, and its incrementally updated monthly report.

The latest version of an order wins regardless of arrival order, so duplicate and out-of-order
changes are safe and an interrupted merge can be rerun. Neither supports concurrent writers.
"""

import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.periods import format_year_month, month_start
from tillroll.operators.joins import join_lookup
from tillroll.operators.ledger import (
    latest_versions,
    filter_newer_versions,
    filter_superseded,
    with_null_version,
)
from tillroll.runtime import storage
from tillroll.runtime.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from tillroll.runtime.execution import (
    cached,
    collect_at_most,
    run_in_parallel,
    staged,
    write_and_read,
)
from tillroll.runtime.outputs import read_parquet_folders, read_or_empty
from tillroll.runtime.versions import VersionedFolder

BUCKET_ROWS = 2_000_000
# Compact once the change log exceeds this fraction of the snapshot's row count. This keeps the
# amortized cost of rewriting the table constant per change.
COMPACTION_SHARE = 0.5

_REPORT = """month date, revenue_before decimal(22,2), revenue_after decimal(22,2),
             rows_before bigint, rows_removed bigint, rows_added bigint"""
_COUNTED = "order_id string, sent_at timestamp_ntz, feed_id bigint, order_date date, sales decimal(10,2)"


class _Snapshot:
    """Base rows bucketed by order ID, plus a log of subsequent changes.

    Rows with a null ID, or a skewed ID that would overflow a bucket, are stored unbucketed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._layout = storage.read_json(spark, f"{folder}/layout.json")
        self.row_count: int = self._layout["rows"]

    @staticmethod
    def write(rows: DataFrame, folder: str) -> None:
        spark, row_count = rows.sparkSession, rows.count()
        rows_per_bucket = max(BUCKET_ROWS, math.ceil(row_count / MAX_BUCKETS))
        num_buckets = max(
            math.ceil(row_count / rows_per_bucket),
            spark.sparkContext.defaultParallelism,
        )
        skewed_ids = (
            _find_skewed_ids(rows, rows_per_bucket)
            if row_count > rows_per_bucket
            else []
        )
        is_null_or_skewed = F.col("order_id").isNull() | F.col("order_id").isin(
            skewed_ids
        )
        run_in_parallel(
            spark,
            [
                lambda: write_bucketed(
                    rows.filter(~is_null_or_skewed),
                    f"{folder}/rows",
                    "order_id",
                    num_buckets,
                ),
                lambda: rows.filter(is_null_or_skewed).write.parquet(f"{folder}/apart"),
            ],
        )
        layout = {"rows": row_count, "buckets": num_buckets, "crowded": skewed_ids}
        storage.write_json(spark, f"{folder}/layout.json", layout)

    def bucketed_rows(self) -> DataFrame:
        path = f"{self._folder}/rows"
        num_buckets = self._layout["buckets"]
        return read_bucketed(
            self._spark, path, schemas.LEDGER_CHANGES_SCHEMA, "order_id", num_buckets
        )

    def corrections(self) -> DataFrame:
        """Return the latest version of each order in the change log."""
        change_log = read_or_empty(
            self._spark, f"{self._folder}/changes", schemas.LEDGER_CHANGES_SCHEMA
        )
        return latest_versions(change_log)

    def log(self, changes: DataFrame) -> int:
        """Append any changes to the log, recording their row count in the new part's name."""
        with cached(changes):
            if count := changes.count():
                changes.write.parquet(
                    f"{self._folder}/changes/{uuid.uuid4().hex}-{count}"
                )
        return count

    def logged_rows(self) -> int:
        parts = storage.list_names(self._spark, f"{self._folder}/changes")
        return sum(int(part.rpartition("-")[2]) for part in parts)

    def rows_by_state(self) -> dict[str, DataFrame]:
        bucketed = self.bucketed_rows()
        changes = self.corrections()
        unbucketed = read_or_empty(
            self._spark, f"{self._folder}/apart", schemas.LEDGER_CHANGES_SCHEMA
        )
        # Safe to broadcast: there are fewer skewed IDs than buckets, each with at most one change.
        skewed_changes = F.broadcast(
            changes.filter(F.col("order_id").isin(self._layout["crowded"]))
        )

        def filter_base_rows(how: str) -> DataFrame:
            return filter_superseded(bucketed, changes, how).union(
                filter_superseded(unbucketed, skewed_changes, how)
            )

        added = filter_newer_versions(changes, bucketed)
        return {
            "kept": filter_base_rows("left_anti"),
            "replaced": filter_base_rows("left_semi"),
            "added": added,
        }

    def current_rows(self) -> DataFrame:
        by_state = self.rows_by_state()
        return by_state["added"].union(by_state["kept"])


def _find_skewed_ids(rows: DataFrame, threshold: int) -> list[str]:
    counts = (
        rows.groupBy("order_id")
        .count()
        .filter(f"order_id IS NOT NULL AND count > {threshold}")
    )
    return [
        row.order_id
        for row in collect_at_most(counts, MAX_BUCKETS, "crowded order ids")
    ]


class LedgerTable:
    """A writable, merge-on-read copy of the reporting table, stored at `path`.

    Merges and reads shuffle only the changes, never the snapshot rows.
    """

    def __init__(self, spark: SparkSession, path: str, compacts_itself: bool = True):
        self._spark = spark
        self._compacts_itself = compacts_itself
        self._snapshots = VersionedFolder(spark, storage.absolute_path(spark, path))

    def start_from(self, ledger: DataFrame) -> None:
        """Write the initial snapshot, unless one has already been committed."""
        if self._snapshots.current() is None:
            self._publish(with_null_version(ledger))

    def upsert(self, changes: DataFrame) -> int:
        """Log the changes newer than their order's stored version and return their count."""
        snapshot = self._current()
        newer_changes = filter_newer_versions(
            latest_versions(changes), snapshot.corrections()
        )
        return self._log(
            snapshot, filter_newer_versions(newer_changes, snapshot.bucketed_rows())
        )

    def append(self, changes: DataFrame) -> int:
        """Like `upsert`, but skip the stored version check. Stale changes are dropped on read."""
        return self._log(self._current(), latest_versions(changes))

    def read(self) -> DataFrame:
        """Return the current rows. `feed_id` identifies each row's source message, if any."""
        return self._current().current_rows().select(*schemas.SALES_COLUMNS, "feed_id")

    def row_states(self) -> DataFrame:
        """Label the latest snapshot's rows as `kept` or `replaced`, and newer rows as `added`."""
        unchanged, replaced, added = (
            rows.select(
                *schemas.SALES_COLUMNS, "feed_id", F.lit(state).alias("row_state")
            )
            for state, rows in self._current().rows_by_state().items()
        )
        return unchanged.union(replaced).union(added)

    def logged_rows(self) -> int:
        return self._current().logged_rows()

    def compact(self) -> None:
        """Merge any logged changes into a new snapshot, preserving each row's version."""
        if self.logged_rows():
            self._publish(self._current().current_rows())

    def was_compacted(self) -> bool:
        return len(self._snapshots.complete()) > 1

    def _current(self) -> _Snapshot:
        return _Snapshot(self._spark, self._snapshots.require_current())

    def _log(self, snapshot: _Snapshot, changes: DataFrame) -> int:
        count = snapshot.log(changes)
        if (
            self._compacts_itself
            and snapshot.logged_rows() > COMPACTION_SHARE * snapshot.row_count
        ):
            self.compact()
        return count

    def _publish(self, rows: DataFrame) -> None:
        with self._snapshots.publish() as folder:
            _Snapshot.write(rows, folder)


class RevenueReport:
    """An incrementally updated monthly revenue report, stored at `path`.

    Each refresh commits the updated monthly totals together with the order versions it applied.
    An order version is applied at most once, so no delta is double-counted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._editions = VersionedFolder(spark, path)

    def start_from(self, ledger: DataFrame) -> None:
        """Write the initial monthly revenue totals, unless they have already been committed."""
        if self._editions.current() is None:
            with self._editions.publish() as version_dir:
                _write_monthly_totals(
                    _build_revenue_deltas(
                        ledger, before="sales", after="sales", rows=1
                    ),
                    version_dir,
                )

    def refresh(self, ledger: DataFrame, changes: DataFrame) -> None:
        """Update the months affected by `changes`. `ledger` must be the report's initial ledger."""
        applied_paths = [
            f"{version_dir}/counted" for version_dir in self._editions.complete()[1:]
        ]
        applied = read_parquet_folders(self._spark, applied_paths, _COUNTED)
        with staged(latest_versions(changes.select(applied.columns))) as incoming:
            previous = latest_versions(_filter_by_order_ids(applied, incoming))
            if filter_newer_versions(incoming, previous).isEmpty():
                return
            monthly_totals = self._months()
            with self._editions.publish() as version_dir:
                added = write_and_read(
                    filter_newer_versions(incoming, previous), f"{version_dir}/counted"
                )
                retracted = previous.join(added, "order_id", "left_semi")
                removed = _filter_by_order_ids(
                    ledger, added.join(previous, "order_id", "left_anti")
                )
                deltas = [
                    _build_revenue_deltas(added, after="sales", added=1),
                    _build_revenue_deltas(retracted, after="-sales", added=-1),
                    _build_revenue_deltas(removed, after="-sales", removed=1),
                ]
                _write_monthly_totals(
                    reduce(DataFrame.union, deltas, monthly_totals), version_dir
                )

    def read(self) -> DataFrame:
        """Return each month's initial and current revenue, with removed and added row counts."""
        return self._months().select(
            format_year_month("month").alias("sales_month"),
            F.expr("double(revenue_before) AS revenue_before"),
            F.expr("double(revenue_after) AS revenue_after"),
            "rows_removed",
            "rows_added",
        )

    def _months(self) -> DataFrame:
        return read_parquet_folders(
            self._spark, [f"{self._editions.require_current()}/months"], _REPORT
        )


def _filter_by_order_ids(rows: DataFrame, orders: DataFrame) -> DataFrame:
    return join_lookup(rows, orders.select("order_id"), ["order_id"], "left_semi")


def _build_revenue_deltas(
    sales: DataFrame,
    after: str,
    before: str = "0",
    rows: int = 0,
    removed: int = 0,
    added: int = 0,
) -> DataFrame:
    """Return each row's contribution to its month's totals in the report."""
    delta_columns = [
        F.expr(str(delta)) for delta in (before, after, rows, removed, added)
    ]
    return sales.select(month_start("order_date").alias("month"), *delta_columns)


def _write_monthly_totals(deltas: DataFrame, version_dir: str) -> None:
    schema = StructType.fromDDL(_REPORT)
    sums = [
        F.coalesce(F.sum(field.name), F.lit(0)).cast(field.dataType).alias(field.name)
        for field in schema[1:]
    ]
    monthly_totals = deltas.toDF(*schema.names).groupBy("month").agg(*sums)
    monthly_totals.filter("rows_before + rows_added > 0").write.parquet(
        f"{version_dir}/months"
    )
