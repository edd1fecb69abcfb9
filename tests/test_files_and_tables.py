"""Tests for persisted job outputs: exports, quarantine tables, reporting tables and reports."""

import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql, to_tuples
from tests.shop import (
    make_ledger_row,
    csv_line,
    make_feed_message,
    make_raw_order,
    make_csv_line_rows,
)
from tillroll.cli import main
from tillroll.plans import (
    cleaning,
    exploration,
    exploration_sql,
    inputs,
    loading,
    loading_sql,
    reporting,
    reporting_sql,
)
from tillroll.runtime import storage
from tillroll.runtime.execution import stage, staged
from tillroll.runtime.outputs import read_or_empty, replace_table
from tillroll.schemas import HEADER_LINE, ORDER_COLUMNS
from tillroll.sources import csv_files, exports, targets


def test_csv_export_round_trips_arbitrary_text(spark, tables, output):
    # Generate random text from characters that CSV readers and writers treat specially.
    rng, alphabet = random.Random(5), "a ,\"\\\n\r\t#'\x00\ufeff\u2028\xe9\U0001f600"

    def generate_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    orders = [{name: generate_text() for name in ORDER_COLUMNS} for _ in range(3_000)]
    orders += [
        dict(zip(ORDER_COLUMNS, HEADER_LINE.split(","))),
        make_raw_order(product_name='x"' * 300_000),
    ]
    input_dir = tables(raw_orders=orders)
    assert_matches_sql(
        loading.csv_sink(spark, input_dir, output), input_dir, loading_sql.CSV_SINK
    )


def test_export_overwrites_previous_output_with_standard_csv(
    spark, tables, small_dir, output
):
    loading.csv_sink(spark, small_dir, output)
    order = make_raw_order(product_name='12" pot, red', profit=None, region="")
    loading.csv_sink(spark, tables(raw_orders=[order]), output)
    files = [
        path.read_text().splitlines() for path in Path(output, "export").glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {HEADER_LINE}
    assert [line for lines in files for line in lines[1:]] == [csv_line(order)]


def test_csv_scan_parses_strictly_and_quarantines_malformed_lines(
    spark, tables, output
):
    records = {
        'a"b, "c",d\\': ['a"b', ' "c"', "d\\"],
        '"a,""b""",,"",NaN': ['a,"b"', None, None, "NaN"],
        '"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
        "," * 8: [],
    }
    malformed = ["," * 9, 'a,"b', '"a" ,b', '"a""']
    input_dir = tables(
        order_csv_lines=make_csv_line_rows(
            1, [HEADER_LINE, *records, None, " ", *malformed]
        )
    )
    expected = [fields + [None] * (9 - len(fields)) for fields in records.values()]
    assert_rows_equal(loading.csv_scan(spark, input_dir, output), expected)
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("line_text"), zip(malformed)
    )


def test_csv_scan_matches_reference_parser_on_random_lines(spark, tables, output):
    # Generate random lines, about half of which are malformed.
    rng = random.Random(9)
    alphabet = 'a\U0001f600 ,,""\\\r'
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(20))) for _ in range(9_000)]
    parsed = [
        (line, brute_force.parse_csv_line(line)) for line in lines if line.strip(" ")
    ]
    records = [fields + [""] * 9 for _, fields in parsed if fields and len(fields) <= 9]
    actual_df = loading.csv_scan(
        spark, tables(order_csv_lines=make_csv_line_rows(1, lines)), output
    )
    assert_rows_equal(
        actual_df, [[field or None for field in fields[:9]] for fields in records]
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == len(parsed) - len(
        records
    )


def test_large_malformed_file_keeps_line_numbers_across_partitions(
    spark, tmp_path, output
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_096)
    lines = [
        HEADER_LINE,
        *[csv_line(make_raw_order(order_id=str(n))) for n in range(2, 1_000)],
    ]
    lines[1], lines[500], lines[900] = 'A-1,"unclosed', "", "," * 9
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    (uploads_dir / "a.csv").write_text("\n".join(lines))
    (uploads_dir / "b.csv").write_text(
        "\n".join([csv_line(make_raw_order(order_id="7", sales="1e1")), "short"])
    )

    orders_df = exports.read_orders(session, str(uploads_dir / "a.csv"))
    assert orders_df.count() == 995 and orders_df.rdd.getNumPartitions() > 10
    numbered_df = loading.rename_columns(session, str(uploads_dir / "a.csv"))
    assert numbered_df.filter("order_id = string(line_no)").count() == 995
    preview_df = loading.preview(session, str(uploads_dir)).select("file_id", "line_no")
    assert_rows_equal(preview_df, [(1, n) for n in range(3, 8)] + [(2, 1), (2, 2)])

    audit_df = loading.csv_upload_audit(session, str(uploads_dir), output)
    assert_rows_equal(
        audit_df,
        [(1, 999, 1, 1, 1, 1, 995, 0, 0, 2), (2, 2, 0, 0, 0, 0, 2, 1, 1, None)],
    )
    quarantine_df = session.read.parquet(f"{output}/quarantine").drop("file_path")
    assert_rows_equal(
        quarantine_df,
        [(1, 2, lines[1], "bad_quote"), (1, 901, lines[900], "extra_field")],
    )


@pytest.mark.parametrize(
    "damage",
    ['A-1,"unclosed', 'a,b,c,d,e,f,g,h,"last', "," * 9, '"a"b,,,,,,,,', "short"],
)
def test_multiline_read_fails_on_malformed_record(spark, tmp_path, damage):
    (tmp_path / "orders").write_text(
        "\n".join([HEADER_LINE, damage, *[csv_line(make_raw_order())] * 3])
    )
    with pytest.raises(csv_files.DamagedExportError):
        exports.read_orders(spark, str(tmp_path / "orders"), multi_line=True)


@pytest.mark.parametrize(
    "job", [exploration.notebook_eda_report, loading.csv_to_sales_table]
)
def test_job_cleans_up_staged_data_after_writing_output(spark, small_dir, output, job):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert job(spark, small_dir, output).count() > 0
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "job, sql",
    [
        (loading.csv_to_sales_table, loading_sql.CSV_TO_SALES_TABLE),
        (exploration.eda_chart_tables, exploration_sql.EDA_CHART_TABLES),
        (reporting.sql_report_pack, reporting_sql.SQL_REPORT_PACK),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_overwrites_previous_output(
    spark, small_dir, awkward_dir, output, job, sql
):
    job(spark, small_dir, output)
    assert_matches_sql(job(spark, awkward_dir, output), awkward_dir, sql)


def test_reports_are_written_with_their_own_column_names(spark, awkward_dir, output):
    reporting.sql_report_pack(spark, awkward_dir, output)
    for report_dir in Path(output).iterdir():
        sql = getattr(reporting_sql, report_dir.name.upper())
        assert_matches_sql(spark.read.parquet(str(report_dir)), awkward_dir, sql)


def test_eda_report_also_writes_profile_tables(spark, awkward_dir, output):
    exploration.notebook_eda_report(spark, awkward_dir, output)
    for name in ("schema_profile", "describe_numeric"):
        sql = getattr(exploration_sql, name.upper())
        assert_matches_sql(spark.read.parquet(f"{output}/{name}"), awkward_dir, sql)


@pytest.mark.parametrize("job", [cleaning.coerce_date, exploration.notebook_eda_report])
def test_strict_mode_accepts_null_dates_and_rejects_invalid_dates(spark, tables, job):
    assert job(
        spark,
        tables(raw_orders=[make_raw_order(), make_raw_order(order_date=None)]),
        strict=True,
    ).collect()
    with pytest.raises(PySparkException, match="unreadable date: 2023-02-29"):
        job(
            spark,
            tables(raw_orders=[make_raw_order(order_date="2023-02-29")]),
            strict=True,
        ).collect()


def test_typed_table_is_created_once_and_reloaded(spark, tables, output):
    orders = [
        make_raw_order(
            order_date="0001-01-01",
            sales="1.005",
            profit="1e-999999999",
            quantity="-2.5",
        ),
        make_raw_order(order_id="A" * 21),
        make_raw_order(profit="-99999999.995"),
        make_raw_order(quantity="2147483647.5"),
    ]
    input_dir = tables(raw_orders=orders)
    loading.typed_sales_table(spark, input_dir, output)
    (row,) = loading.typed_sales_table(spark, input_dir, output).collect()
    assert list(map(str, row[6:])) == ["1.01", "0.00", "-3", "1", "1"]
    first_column = spark.sql("DESCRIBE retail_sales_db.retail_sales").first()
    assert first_column[:2] == ("order_id", "varchar(20)")
    invalid_columns_df = spark.read.parquet(f"{output}/quarantine").select(
        "column_at_fault"
    )
    assert_rows_equal(invalid_columns_df, [("order_id",), ("profit",), ("quantity",)])

    with pytest.raises(FileExistsError, match="is kept in"):
        loading.typed_sales_table(
            spark, tables(raw_orders=[make_raw_order()]), f"{output}-elsewhere"
        )
    assert spark.read.parquet(f"{output}/retail_sales_db/retail_sales").collect() == [
        row
    ]


def test_cleaning_audit_quarantines_dropped_rows_with_raw_values(
    spark, awkward_dir, output
):
    metrics = dict(cleaning.cleaning_audit(spark, awkward_dir, output).collect())
    counts_by_row = Counter()
    counts_by_reason = Counter()
    for *raw_values, reason, count in to_tuples(
        spark.read.parquet(f"{output}/quarantine")
    ):
        counts_by_row[tuple(raw_values)] += count
        counts_by_reason[reason] += count
    assert counts_by_row <= Counter(to_tuples(run_sql(awkward_dir, "FROM raw_orders")))
    assert counts_by_reason.items() <= metrics.items()
    assert counts_by_reason.total() == metrics["input"] - metrics["kept"]


def test_ledger_upsert_is_idempotent_and_order_independent(spark, tables, output):
    ledger = [
        make_ledger_row(),
        make_ledger_row(),
        make_ledger_row(order_id="A-2"),
        make_ledger_row(order_id=None),
    ]
    invalid_message = make_feed_message(9, 30, sales="1e9")
    newer_dir = tables(
        order_ledger=ledger,
        order_feed=[
            make_feed_message(5, 20, sales="7"),
            invalid_message,
            invalid_message,
        ],
    )
    older_dir = tables(
        order_ledger=ledger,
        order_feed=[make_feed_message(6, 10), make_feed_message(7, order_id="A-3")],
    )
    for input_dir in (newer_dir, older_dir, newer_dir):
        merged_df = loading.ledger_upsert(spark, input_dir, output)
        report_df = loading.monthly_revenue_refresh(spark, input_dir, output)

    expected = [("A-1", 5), ("A-2", None), ("A-3", 7), (None, None)]
    assert_rows_equal(merged_df.select("order_id", "feed_id"), expected)
    assert_rows_equal(report_df, [("2024-03", 40.0, 37.0, 2, 2)])
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "feed_id", "reason"
    )
    assert_rows_equal(quarantine_df, [(9, "sales_does_not_fit")])

    main(["compact", "--ledger", f"{output}/ledger"])
    snapshot_paths = [f"{output}/ledger/v000002/{name}" for name in ("rows", "apart")]
    assert spark.read.parquet(*snapshot_paths).count() == 4
    merged_df = loading.ledger_upsert(spark, older_dir, output)
    assert_rows_equal(merged_df.select("order_id", "feed_id"), expected)


def test_partially_written_ledger_snapshot_is_rebuilt(spark, awkward_dir, output):
    partial_snapshot_dir = Path(output, "ledger", "v000001", "rows")
    partial_snapshot_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file left by a killed run.
    (partial_snapshot_dir / "part-0.parquet").write_bytes(b"PAR1")
    merged_df = loading.ledger_upsert(spark, awkward_dir, output)
    assert_matches_sql(merged_df, awkward_dir, loading_sql.LEDGER_UPSERT)


def test_table_load_is_skipped_without_target(spark, small_dir, caplog):
    targets.overwrite_sales_table(
        inputs.ledger(spark, small_dir), targets.parse_target(None)
    )
    assert "table load is skipped" in caplog.text


def test_jdbc_write_is_batched_and_limits_connections(spark, small_dir):
    # The URL and password are fake; the writer is mocked, so no connection is opened.
    jdbc_url = "jdbc:mysql://db.invalid/shop?password=made-up"
    target = targets.parse_target(jdbc_url)
    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        targets.overwrite_sales_table(inputs.ledger(spark, small_dir), target)
    expected_properties = {"numPartitions": "16", "batchsize": "10000"}
    mock_jdbc.assert_called_once_with(
        jdbc_url, "retail_sales", mode="overwrite", properties=expected_properties
    )
    assert "made-up" not in repr(target)


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in stage(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_checkpoint_dir():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_failed_replace_preserves_existing_table(spark, output):
    replace_table(spark.range(2), output)
    with pytest.raises(PySparkException, match="made-up failure"):
        replace_table(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('made-up failure'))"),
            output,
        )
    assert_rows_equal(read_or_empty(spark, output, "id bigint"), [(0,), (1,)])
    replace_table(spark.range(5, 6), output)
    assert_rows_equal(read_or_empty(spark, output, "id bigint"), [(5,)])
