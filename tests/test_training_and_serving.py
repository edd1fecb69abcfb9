"""Tests for the training workflow, the saved model bundle and the outputs served from it."""

import csv
from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.shop import make_raw_order
from tillroll.models import training
from tillroll.plans import cleaning_sql, inputs, modelling, reporting


@pytest.fixture(scope="module")
def run_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def comparison(spark, medium_dir, run_dir):
    return modelling.training_workflow(
        spark, medium_dir, str(run_dir), str(run_dir)
    ).collect()


@pytest.fixture(scope="module")
def bundle_dir(comparison, run_dir) -> str:
    return str(run_dir / "bundle")


def test_random_forest_outperforms_linear_model_on_shared_holdout(
    comparison, medium_dir
):
    linear, forest = comparison
    clean_count = len(brute_force.clean_sales(medium_dir))
    holdout_count = -(-clean_count // 5)
    assert {row[1:3] for row in comparison} == {
        (clean_count - holdout_count, holdout_count)
    }
    assert 0.65 < linear.r2 < 0.9 and 0.85 < forest.r2 < 0.99
    assert (linear.is_best, forest.is_best) == (False, True)


def test_training_writes_expected_artifacts(spark, comparison, run_dir, medium_dir):
    (metrics_file,) = (run_dir / "metrics").glob("*.csv")
    assert list(csv.reader(metrics_file.read_text().splitlines())) == [
        ["Model", "RMSE", "MAE", "R2 Score"],
        *[[row.model, str(row.rmse), str(row.mae), str(row.r2)] for row in comparison],
    ]
    assert len(list((run_dir / "charts").iterdir())) == 5
    assert spark.read.parquet(str(run_dir / "importances")).count() == 10
    sales_df = spark.read.parquet(str(run_dir / "retail_sales"))
    assert_matches_sql(sales_df, medium_dir, cleaning_sql.CLEAN_SALES)


def test_training_handles_extreme_sales_values(spark, tables, output):
    sales = {n: "1e200" if n % 3 == 0 else str(n) for n in range(1, 60)}
    orders = [
        make_raw_order(order_id=str(n), quantity=str(n), sales=text)
        for n, text in sales.items()
    ]
    clean_df = inputs.clean_sales(spark, tables(raw_orders=orders))
    metrics = training.train(clean_df, output, trees=10).collect()
    assert [
        1e199 < row.mae <= row.rmse < 1e200 and -9 < row.r2 < 1 for row in metrics
    ] == [True] * 2


def test_home_page_record_before_and_after_training(
    spark, medium_dir, comparison, output
):
    trained, untrained = sorted(
        reporting.home_page_record(spark, medium_dir, output).collect()
    )
    clean_pdf = brute_force.clean_sales(medium_dir)
    menu_options = (sorted(set(clean_pdf.region)), sorted(set(clean_pdf.category)))
    summary = reporting.dashboard_summary(spark, medium_dir).first()
    assert trained[1:8] == untrained[1:8] == (*summary, *menu_options)
    assert untrained[9:] == ([0] * 5, 0, "Model not trained", *[None] * 6)
    chart_row_counts = [
        60,
        len(menu_options[0]),
        len(menu_options[1]),
        len(menu_options[1]),
        25,
    ]
    metrics = [value for row in comparison for value in (row.rmse, row.mae, row.r2)]
    assert trained[9:] == (chart_row_counts, 10, "Random Forest Regressor", *metrics)
    for chart in spark.read.json(f"{output}/trained/home_page").first().charts:
        assert spark.read.parquet(chart.path).count() == chart.row_count


def test_home_page_record_uses_defaults_when_export_is_missing(spark, tmp_path):
    (page,) = reporting.home_page_record(spark, str(tmp_path)).collect()
    assert (
        page[:8] == ("untrained", 0, 0, 0, "N/A", "N/A", [], [])
        and len(page.charts) == 6
    )


def test_dashboard_shows_served_model(
    spark, medium_dir, bundle_dir, comparison, output
):
    summary = reporting.dashboard_summary(spark, medium_dir, output, bundle_dir).first()
    page = spark.read.json(f"{output}/dashboard").first()
    assert page.model_name == "Random Forest Regressor"
    assert [metric.rmse for metric in page.metrics] == [row.rmse for row in comparison]
    assert page.regions == sorted(set(brute_force.clean_sales(medium_dir).region))
    assert page.total_sales_text == f"${summary.total_sales:,.2f}"


def test_dashboard_uses_defaults_without_data_or_model(spark, tmp_path, output):
    summary_df = reporting.dashboard_summary(spark, str(tmp_path), output)
    assert_rows_equal(summary_df, [(0.0, 0.0, 0.0, "N/A", "N/A")])
    page = spark.read.json(f"{output}/dashboard").first()
    assert (page.model_name, page.metrics) == ("Model not trained", [])
