"""Tests for the linear model and its downstream jobs against a dense least-squares reference."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import DenseLinearModel
from tests.compare import assert_rows_equal, run_sql_to_pandas
from tests.shop import (
    make_ledger_row,
    make_feed_message,
    make_raw_order,
    make_prediction_request,
)
from tillroll.models import cells, features
from tillroll.plans import modelling, streams, streams_sql
from tillroll.plans.catalogue import JOBS
from tillroll.plans.inputs_sql import LABELLED_ROWS
from tillroll.runtime.execution import TooManyRowsError

parametrize_sales_datasets = pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "hollow"], indirect=True
)


@pytest.fixture
def dense(data_dir) -> DenseLinearModel:
    return DenseLinearModel(brute_force.load_labelled_rows(data_dir))


@parametrize_sales_datasets
def test_coefficients_match_minimum_norm_least_squares(spark, data_dir, dense):
    assert_rows_equal(modelling.linear_regression(spark, data_dir), dense.terms(), 1e-8)


def test_collinear_and_constant_features_match_reference_fit(spark, tables):
    def make_order(n: int) -> dict:
        collinear_fields = {"region": f"R{n % 3}", "category": f"C{n % 3}"}
        return make_ledger_row(
            **collinear_fields, quantity=n, profit=0.1 * n + 7, sales=n * n
        )

    input_dir = tables(order_ledger=[make_order(n) for n in range(1, 40)])
    expected = DenseLinearModel(brute_force.load_labelled_rows(input_dir))
    assert_rows_equal(
        modelling.linear_regression(spark, input_dir), expected.terms(), 1e-7
    )


def test_extreme_quantity_outlier_does_not_distort_other_coefficients(spark, tables):
    rows = [
        make_ledger_row(region=f"R{n % 2}", profit=n, sales=3 * n + 10 * (n % 2) + 1)
        for n in range(20)
    ]
    input_dir = tables(order_ledger=[*rows, rows[4] | {"quantity": 2_000_000_000}])
    coefficients = dict(modelling.linear_regression(spark, input_dir).collect())
    assert (coefficients["Profit"], coefficients["Region: R1"]) == pytest.approx((3, 5))


def test_distributed_fit_matches_reference_fit(spark, tables, monkeypatch):
    connected_rows = [
        make_ledger_row(region=f"R{n % 3}", category=f"C{n % 2}", sales=n * n)
        for n in range(1, 12)
    ]
    isolated_rows = [
        make_ledger_row(region="X", category="X", profit=n, sales=n + 5)
        for n in range(3)
    ]
    input_dir = tables(order_ledger=connected_rows + isolated_rows)
    monkeypatch.setattr(cells, "LOCAL_CELLS", 2)
    expected = DenseLinearModel(brute_force.load_labelled_rows(input_dir))
    assert_rows_equal(
        modelling.linear_regression(spark, input_dir), expected.terms(), 1e-8
    )


def test_fits_and_encodes_five_thousand_sparsely_connected_levels(spark, tables):
    effects = np.random.default_rng(2).integers(-40, 40, 5_000)
    feature_names = [
        f"{'Region' if n % 2 else 'Category'}: {n:04}" for n in range(5_000)
    ]
    rows = [
        make_ledger_row(
            region=f"{n | 1:04}",
            category=f"{n + n % 2:04}",
            quantity=units,
            sales=200 + effects[n] + effects[n + 1] + 7 * units,
        )
        for n in range(4_999)
        for units in (1, 2 + n % 3)
    ]
    input_dir = tables(
        order_ledger=rows,
        score_requests=[make_prediction_request(1, region="0003", category="4998")],
    )
    coefficients = pd.Series(
        dict(modelling.linear_regression(spark, input_dir).collect())
    )
    centred = effects.reshape(-1, 2) - effects.reshape(-1, 2).mean(axis=0)
    np.testing.assert_allclose(
        coefficients[[*feature_names, "Quantity"]], [*centred.ravel(), 7], atol=1e-6
    )
    vector = modelling.assemble_features(spark, input_dir).first().features
    assert np.flatnonzero(vector).tolist() == [1, 4_999, 5_000, 5_001, 5_002]
    assert (
        sum(modelling.one_hot_encode(spark, input_dir).first()[1:], [])
        == vector[:5_000]
    )


def test_raises_when_model_exceeds_broadcast_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(cells, "LOCAL_CELLS", 5)
    monkeypatch.setattr(cells, "MODEL_BYTES", 100)
    with pytest.raises(TooManyRowsError, match="more than 100 bytes"):
        modelling.linear_regression(spark, awkward_dir)


@parametrize_sales_datasets
def test_metrics_and_segment_errors_on_clean_sales(spark, data_dir, dense):
    scored = brute_force.clean_sales(data_dir).assign(prediction=dense.predict)
    expected_metrics = (
        "Linear Regression",
        *brute_force.compute_rounded_metrics(scored.sales, scored.prediction),
    )
    assert_rows_equal(modelling.regression_metrics(spark, data_dir), [expected_metrics])
    expected_segment_errors = brute_force.compute_error_profile(
        scored, ["region", "category"]
    )
    assert_rows_equal(
        modelling.segment_errors(spark, data_dir), expected_segment_errors, 1e-8
    )


@parametrize_sales_datasets
def test_ablation_refits_without_each_feature(spark, data_dir):
    train = brute_force.load_labelled_rows(data_dir)
    clean_sales = brute_force.clean_sales(data_dir)
    ablation_metrics = {
        name: brute_force.metrics(
            clean_sales.sales, DenseLinearModel(train, name).predict(clean_sales)
        )
        for name in ("none", *features.FEATURE_COLUMNS)
    }
    baseline_rmse = ablation_metrics["none"][1]
    expected = [
        (name, *row, row[1] / baseline_rmse if baseline_rmse else None)
        for name, row in ablation_metrics.items()
    ]
    assert_rows_equal(modelling.feature_ablation(spark, data_dir), expected, 1e-8)


@parametrize_sales_datasets
def test_backtest_trains_on_earlier_years_only(spark, data_dir):
    rows = brute_force.load_labelled_rows(data_dir)
    expected = []
    for year in sorted(set(rows.order_year))[1:]:
        train = rows[rows.order_year < year]
        test = rows[rows.order_year == year]
        predictions = DenseLinearModel(train).predict(test)
        expected.append(
            (year, len(train), *brute_force.metrics(test.sales, predictions))
        )
    assert_rows_equal(modelling.yearly_backtest(spark, data_dir), expected, 1e-8)


def test_backtest_handles_outlier_year(spark, tables):
    order_dates = [date(202, 5, 1), date(2024, 1, 1), date(2024, 2, 1)]
    input_dir = tables(
        order_ledger=[
            make_ledger_row(order_date=day, sales=day.month) for day in order_dates
        ]
    )
    assert_rows_equal(
        modelling.yearly_backtest(spark, input_dir),
        [(2024, 1, 2, 12.5**0.5, 3.5, -49.0)],
    )


@parametrize_sales_datasets
def test_streaming_predictions_match_reference(spark, data_dir, dense):
    scored_requests = brute_force.requests(data_dir).assign(prediction=dense.predict)
    expected = [
        (
            (r.request_id, r.status, r.order_month, round(max(r.prediction, 0.0), 2))
            if r.status == "ok"
            else (r.request_id, r.status, r.order_month, None)
        )
        for r in scored_requests.itertuples()
    ]
    assert_rows_equal(streams.stream_predict_sales(spark, data_dir), expected)


@parametrize_sales_datasets
def test_streaming_daily_errors_match_reference(spark, data_dir, dense):
    messages = run_sql_to_pandas(
        data_dir,
        f"""SELECT * FROM ({streams_sql.STREAM_CLEAN_ORDERS})
            JOIN (SELECT DISTINCT feed_id, sent_at FROM order_feed) USING (feed_id)""",
    )
    predictions = dense.predict(messages).clip(0)
    scored = messages.assign(day=messages.sent_at.dt.date, prediction=predictions)
    expected = brute_force.compute_error_profile(scored, ["day"])
    assert_rows_equal(streams.stream_model_error(spark, data_dir), expected, 1e-8)


@pytest.mark.parametrize(
    "job",
    [
        "linear_regression",
        "segment_errors",
        "feature_ablation",
        "yearly_backtest",
        "stream_predict_sales",
        "stream_model_error",
    ],
)
def test_returns_empty_without_labelled_rows(spark, tables, job):
    input_dir = tables(
        raw_orders=[make_raw_order()],
        order_ledger=[make_ledger_row(sales=-1)],
        order_feed=[make_feed_message(1)],
    )
    assert JOBS[job](spark, input_dir).collect() == []


@pytest.mark.parametrize("job", ["feature_ablation"])
def test_returns_empty_without_clean_rows(spark, tables, job):
    input_dir = tables(
        order_ledger=[make_ledger_row()], score_requests=[make_prediction_request(1)]
    )
    assert JOBS[job](spark, input_dir).collect() == []


def test_metrics_report_zero_rows_without_a_model(spark, tables):
    actual = modelling.regression_metrics(spark, tables(raw_orders=[make_raw_order()]))
    assert_rows_equal(actual, [("Linear Regression", 0, None, None, None)])
