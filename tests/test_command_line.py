"""End-to-end tests of the CLI commands as documented in the README."""

from pathlib import Path

import pandas as pd
import pytest

from tests.shop import csv_line, make_raw_order, make_prediction_request
from tillroll.cli import TABLE_ENV_VAR, main
from tillroll.plans.catalogue import JOBS
from tillroll.schemas import HEADER_LINE


@pytest.fixture
def tillroll(spark, capsys, monkeypatch):
    monkeypatch.delenv(TABLE_ENV_VAR, raising=False)

    def run_cli(*args: str, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_cli


def write_csv_upload(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\r\n".join([HEADER_LINE, *lines]).encode("utf-8-sig"))


@pytest.fixture
def orders(tmp_path) -> Path:
    """Write a CSV file with one deliberately malformed line followed by 100 valid orders."""
    prices = {"Garden": 5, "Toys": 40}
    records = [
        make_raw_order(
            order_id=f"{name}-{n}", category=name, quantity=str(n), sales=str(n * price)
        )
        for name, price in prices.items()
        for n in range(1, 51)
    ]
    write_csv_upload(tmp_path / "orders.csv", 'A-0,"unclosed', *map(csv_line, records))
    return tmp_path / "orders.csv"


def test_train_predict_and_report_from_csv_export(
    tillroll, tables, orders, tmp_path, caplog
):
    run_dir = tmp_path / "run"
    table_dir = tmp_path / "table"
    train_stdout = tillroll(
        "train",
        "--load-table",
        orders=orders,
        output=run_dir,
        table=table_dir,
        trees=20,
    )
    assert (
        "Linear Regression" in train_stdout
        and len(pd.read_parquet(table_dir / "retail_sales")) == 100
    )
    assert pd.read_parquet(run_dir / "malformed").line_no.tolist() == [2]
    assert "Malformed lines" in caplog.text

    bundle_dir = run_dir / "bundle"
    predict_options = {
        "bundle": bundle_dir,
        "region": "North",
        "category": "Toys",
        "profit": 45,
    }
    expected_prefix = (
        "Region: North\nCategory: Toys\nQuantity: 3\nProfit: 45\nPredicted sales: $"
    )
    assert tillroll("predict-one", **predict_options, quantity=3).startswith(
        expected_prefix
    )
    with pytest.raises(SystemExit, match="must be numbers"):
        tillroll("predict-one", **predict_options, quantity="three")

    requests_path = (
        f"{tables(score_requests=[make_prediction_request(1)])}/score_requests.parquet"
    )
    tillroll(
        "predict", requests=requests_path, bundle=bundle_dir, output=run_dir, month=12
    )
    assert pd.read_parquet(run_dir / "predictions").order_month.tolist() == [12]

    dashboard_stdout = tillroll(
        "dashboard", orders=orders, training=run_dir, output=tmp_path / "page"
    )
    assert (
        "$57,375.00" in dashboard_stdout
        and f"{run_dir}/charts/sales_by_region" in dashboard_stdout
    )
    tillroll("reports", table=table_dir, output=run_dir / "reports")
    assert pd.read_parquet(run_dir / "reports" / "top_categories").category[0] == "Toys"


def test_predict_one_fails_without_trained_model(tillroll, tmp_path):
    with pytest.raises(SystemExit, match="Run the training first"):
        tillroll(
            "predict-one",
            bundle=tmp_path,
            region="a",
            category="b",
            quantity=1,
            profit=1,
        )


def test_dashboard_reads_multiline_spreadsheet_export(tillroll, tmp_path):
    orders_path = tmp_path / "orders.csv"
    write_csv_upload(
        orders_path,
        csv_line(make_raw_order(sales="1234.5")),
        csv_line(make_raw_order(product_name="two\nlines")),
    )
    stdout = tillroll(
        "dashboard", "--multi-line", orders=orders_path, output=tmp_path / "page"
    )
    assert (
        "$1,244.50" in stdout and "Model not trained" in stdout and "[Garden]" in stdout
    )


def test_watch_csv_and_load_csv_ingest_upload_folder(spark, tillroll, tmp_path):
    uploads_dir = tmp_path / "uploads"
    stream_output_dir = tmp_path / "live"
    write_csv_upload(uploads_dir / "a.csv", csv_line(make_raw_order()), 'A-9,"unclosed')
    tillroll("watch-csv", folder=uploads_dir, output=stream_output_dir)
    write_csv_upload(
        uploads_dir / "b.csv",
        csv_line(make_raw_order(quantity="1.0")),
        csv_line(make_raw_order(order_id="A-2")),
    )
    tillroll("watch-csv", folder=uploads_dir, output=stream_output_dir)
    assert sorted(pd.read_parquet(stream_output_dir / "orders").order_id) == [
        "A-1",
        "A-2",
    ]

    tillroll("load-csv", folder=uploads_dir, output=tmp_path, table="table:uploaded")
    assert sorted(spark.table("uploaded").toPandas().order_id) == ["A-1", "A-2"]
    (malformed_file,) = pd.read_parquet(tmp_path / "quarantine").file_path
    assert malformed_file.endswith("a.csv")


def test_init_data_folder_and_run_job(tillroll, orders, tmp_path):
    tillroll("init", orders=orders, data=tmp_path)
    assert "Toys" in tillroll("run", "top_categories", data=tmp_path)
    tillroll("run", "duplicate_count", data=tmp_path, output=tmp_path)
    assert pd.read_parquet(tmp_path / "result").distinct_rows.tolist() == [100]
    with pytest.raises(SystemExit, match="duplicate_count does not take --strict"):
        tillroll("run", "duplicate_count", "--strict", data=tmp_path)


def test_jobs_command_lists_every_job_with_description(tillroll):
    entries = [line.split(maxsplit=1) for line in tillroll("jobs").splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        JOBS
    )
