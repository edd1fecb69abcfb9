"""Tests for ledger upsert cost, compaction and order version history."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from tests import shop
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from tests.shop import make_ledger_row, make_feed_message
from tillroll.cli import main
from tillroll.operators.history import as_of
from tillroll.operators.ledger import validate_messages
from tillroll.plans import inputs, loading, loading_sql
from tillroll.schemas import ORDER_COLUMNS
from tillroll.sources import ledger_table
from tillroll.sources.ledger_table import LedgerTable

SATURDAY, MONDAY = 3 * 1_440, 5 * 1_440


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 13)
    return session


def list_table_paths(root_dir: str) -> set[Path]:
    return {
        path for path in Path(root_dir).rglob("*") if "quarantine" not in path.parts
    }


def test_replayed_feed_writes_no_new_table_files(spark, small_dir, output):
    def upsert_and_list_paths() -> set[Path]:
        loading.ledger_upsert(spark, small_dir, output)
        loading.monthly_revenue_refresh(spark, small_dir, output)
        return list_table_paths(output)

    assert upsert_and_list_paths() == upsert_and_list_paths()
    assert LedgerTable(spark, f"{output}/ledger").logged_rows() > 300


def test_read_shuffles_only_the_change_log(wide, small_dir, output, capsys):
    loading.ledger_upsert(wide, small_dir, output).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    indents = [len(re.match(r"[ :+-]*", line)[0]) for line in plan_lines]
    bucketed_scans = [
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    ]
    assert len(bucketed_scans) == 2
    for scan in bucketed_scans:
        ancestors = [
            n for n in range(scan) if indents[n] < min(indents[n + 1 : scan + 1])
        ]
        assert not any("Exchange" in plan_lines[i] for i in ancestors)
    assert not [
        table
        for table in wide.catalog.listTables()
        if table.name.startswith("tillroll_")
    ]


def test_hot_keys_are_excluded_from_buckets(wide, awkward_dir, output, monkeypatch):
    monkeypatch.setattr(ledger_table, "BUCKET_ROWS", 100)
    monkeypatch.setattr(ledger_table, "COMPACTION_SHARE", 9)
    input_tables = shop.make_edge_case_tables()
    input_tables["order_ledger"] += [
        make_ledger_row(order_id=key) for key in ("hot", "cold")
    ] * 150
    input_tables["order_feed"].append(make_feed_message(9_000, order_id="hot"))
    input_dir = shop.write_tables(Path(output, "shop"), **input_tables)
    merged_df = loading.ledger_upsert(wide, input_dir, output)
    assert_matches_sql(merged_df, input_dir, loading_sql.LEDGER_UPSERT)
    bucketed_df = wide.read.parquet(f"{output}/ledger/v000001/rows")
    assert bucketed_df.filter(
        "order_id IS NULL OR order_id IN ('hot', 'cold')"
    ).isEmpty()


def test_table_auto_compacts_when_change_log_exceeds_threshold(spark, tables, output):
    feed = [make_feed_message(feed_id, order_id=f"A-{feed_id}") for feed_id in range(6)]
    input_dir = tables(
        order_ledger=[make_ledger_row(order_id=f"A-{n}") for n in range(10)],
        order_feed=feed,
    )
    table, (changes_df, _) = LedgerTable(spark, output), validate_messages(
        inputs.feed(spark, input_dir)
    )
    table.start_from(inputs.ledger(spark, input_dir))
    assert (table.upsert(changes_df.filter("feed_id < 5")), table.logged_rows()) == (
        5,
        5,
    )
    assert (table.upsert(changes_df), table.logged_rows()) == (1, 0)
    assert table.upsert(changes_df) == 0
    assert_matches_sql(table.read(), input_dir, loading_sql.LEDGER_UPSERT)


def test_late_stale_message_is_ignored_after_compaction(spark, tables, output):
    feed = [
        make_feed_message(1, MONDAY, order_id="stays"),
        make_feed_message(2, SATURDAY, order_id="stays"),
        make_feed_message(3, order_id="overtaken"),
        make_feed_message(4, SATURDAY, order_id="overtaken"),
        *[make_feed_message(5, SATURDAY)] * 2,
    ]
    input_dir = tables(
        order_ledger=[
            make_ledger_row(),
            make_ledger_row(),
            make_ledger_row(order_id=None),
        ],
        order_feed=feed,
    )
    expected = [
        ("stays", 1, "kept"),
        ("overtaken", 3, "replaced"),
        ("overtaken", 4, "added"),
        *[("A-1", None, "replaced")] * 2,
        ("A-1", 5, "added"),
        (None, None, "kept"),
    ]
    for _ in range(2):
        states_df = loading.ledger_compaction(spark, input_dir, output)
        assert_rows_equal(
            states_df.select("order_id", "feed_id", "row_state"), expected
        )
    table = LedgerTable(spark, f"{output}/ledger")
    table.compact()
    assert_matches_sql(table.read(), input_dir, loading_sql.LEDGER_UPSERT)


def test_incremental_refreshes_match_full_refresh(spark, awkward_dir, tables, output):
    input_tables = shop.make_edge_case_tables()
    for offset in range(3):
        batch = input_tables | {"order_feed": input_tables["order_feed"][offset::3]}
        report_df = loading.monthly_revenue_refresh(spark, tables(**batch), output)
    assert_matches_sql(report_df, awkward_dir, loading_sql.MONTHLY_REVENUE_REFRESH)


def test_new_version_is_created_only_when_a_field_changes(spark, tables, output):
    updates = [
        (1, 0, "10"),
        (2, 5, "10.001"),
        (4, 9, "10"),
        (3, 9, "11"),
        (5, 20, "tbd"),
    ]
    feed = [
        make_feed_message(feed_id, minute, sales=amount)
        for feed_id, minute, amount in updates
    ]
    input_dir = tables(
        order_ledger=[make_ledger_row(), make_ledger_row(order_id=None)],
        order_feed=feed * 2,
    )
    start_time = datetime(2026, 7, 1)
    update_time = datetime(2026, 7, 1, 0, 9)
    assert_rows_equal(
        loading.order_history(spark, input_dir, output).drop(*ORDER_COLUMNS),
        [
            (0, None, None, None),
            (0, None, None, start_time),
            (1, 1, start_time, update_time),
            (2, 3, update_time, update_time),
            (3, 4, update_time, None),
        ],
    )
    time_arg = "--time=2026-07-01T02:09+02:00"
    main(["rewind", f"--history={output}/history", time_arg, f"--output={output}"])
    assert [row.sales for row in spark.read.parquet(f"{output}/orders").collect()] == [
        10,
        10,
    ]


def test_history_handles_order_spanning_multiple_partitions(wide, tables):
    feed = [
        make_feed_message(n, n // 3, sales=str(n // 7 % 3 if n < 300 else n // 200))
        for n in range(900)
    ]
    feed += [
        make_feed_message(1_000 + n, n % 50, order_id=f"A-{n % 40}") for n in range(200)
    ]
    input_dir = tables(order_ledger=[make_ledger_row()] * 3, order_feed=feed)
    history_df = loading.order_history(wide, input_dir)
    assert_matches_sql(history_df, input_dir, loading_sql.ORDER_HISTORY)

    as_of_time = datetime(2026, 7, 1, 0, 30)
    feed_subquery = f"(FROM order_feed WHERE sent_at <= '{as_of_time}')"
    expected = run_sql(
        input_dir, loading_sql.LEDGER_UPSERT.replace("order_feed", feed_subquery)
    )
    assert_rows_equal(
        as_of(history_df, as_of_time), to_tuples(expected.select(ORDER_COLUMNS))
    )
