"""Tests for per-product and per-category regressions, price factors, clipping and forecasting."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples
from tests.shop import make_ledger_row
from tillroll.models import cells as cell_tables
from tillroll.models import least_absolute
from tillroll.models.price_factors import DIMENSIONS, fit_price_factors
from tillroll.operators import price_outliers
from tillroll.plans import inputs, pricing, pricing_sql
from tillroll.plans.catalogue import JOBS


def make_ledger_row_for_month(month: int, **fields) -> dict:
    return make_ledger_row(
        order_date=date(2020 + month // 12, month % 12 + 1, 9), **fields
    )


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_product_models_match_dense_least_squares(spark, data_dir):
    complete_rows = brute_force.load_labelled_rows(data_dir).dropna(
        subset=["quantity", "profit"]
    )
    expected = []
    for name, rows in complete_rows.groupby("product_name"):
        design_matrix = brute_force.build_numeric_design_matrix(rows)
        coefficients, rss, rank, _ = np.linalg.lstsq(
            design_matrix, rows.sales, rcond=None
        )
        if len(rows) >= 30:
            expected_fit = (
                [*coefficients, math.sqrt(rss[0] / len(rows))]
                if rank == 4
                else [None] * 5
            )
            expected.append((name, len(rows), *expected_fit))
    assert expected
    assert_rows_equal(pricing.product_models(spark, data_dir), expected, 1e-8)


def test_product_models_distinguish_exact_from_near_collinearity(spark, tables):
    collinear = [
        make_ledger_row_for_month(n, quantity=n, profit=0.07 * n, sales=2 * n + 5)
        for n in range(30)
    ]
    near_collinear = [
        *collinear,
        make_ledger_row_for_month(
            3, quantity=9_000_000, profit=630_000.01, sales=18_000_005
        ),
    ]
    single_month = [make_ledger_row(quantity=n, profit=n * n) for n in range(30)]
    products = {
        "tied": collinear,
        "nearly": near_collinear,
        "one month": single_month,
        "rare": collinear[1:],
    }
    rows = [
        row | {"product_name": name}
        for name, orders in products.items()
        for row in orders
    ]
    rank_deficient = [(name, 30, *[None] * 5) for name in ("tied", "one month")]
    expected = [("nearly", 31, 5.0, 2.0, 0.0, 0.0, 0.0), *rank_deficient]
    assert_rows_equal(
        pricing.product_models(spark, tables(order_ledger=rows)), expected
    )


@pytest.fixture
def hard_categories(tables) -> str:
    rng = np.random.default_rng(3)

    def make_orders(noise, **overrides) -> list[dict]:
        rows = []
        for error in noise:
            month, quantity, profit = rng.integers(
                [0, 1, -500], [12, 10, 9000]
            ).tolist()
            features = {
                "month": month,
                "quantity": quantity,
                "profit": profit / 100,
            } | overrides
            sales = (
                200
                + 30 * features["quantity"]
                + 2 * features["profit"]
                + features["month"]
                + error
            )
            rows.append(make_ledger_row_for_month(**features, sales=abs(sales) + 1))
        return rows

    noisy_rows = make_orders(rng.normal(0, 20, 36))
    categories = {
        "noisy": noisy_rows,
        "heavy tails": make_orders(rng.standard_cauchy(36) * 30),
        "exact": make_orders(np.zeros(32)),
        "exact but for typos": make_orders([0] * 31 + [90_000, 5_000_000]),
        "one month": make_orders(rng.normal(0, 20, 33), month=4),
        "no profit": make_orders(rng.normal(0, 20, 33), profit=0),
        "mostly copies": noisy_rows[:20] + [noisy_rows[0]] * 300,
        "all copies": [noisy_rows[1]] * 30,
        "barcode": [*noisy_rows[:33], noisy_rows[34] | {"quantity": 2_000_000_000}],
        "narrow profits": [
            row | {"profit": row["profit"] + 70_000} for row in noisy_rows
        ],
        "too few": noisy_rows[:29],
    }
    return tables(
        order_ledger=[
            row | {"category": name}
            for name, rows in categories.items()
            for row in rows
        ]
    )


def test_least_absolute_fit_reaches_brute_force_minimum(spark, hard_categories, caplog):
    rows = brute_force.load_labelled_rows(hard_categories)
    fits = pricing.least_absolute_fit(spark, hard_categories).collect()
    assert sorted(fit.category for fit in fits) == sorted(
        set(rows.category) - {"too few"}
    )
    for category, row_count, *coefficients, mae in fits:
        group = rows[rows.category == category]
        design_matrix = brute_force.build_numeric_design_matrix(group)
        sales = group.sales.to_numpy()
        min_mae = brute_force.compute_exact_min_mae(design_matrix, sales)
        assert row_count == len(group)
        assert mae == pytest.approx(
            np.abs(sales - design_matrix @ coefficients).mean(), abs=1e-9
        )
        assert mae <= min_mae + max(1e-3 * min_mae, 1e-6), category
    assert "not settled" not in caplog.text


def test_least_absolute_fit_converges_with_large_profits_and_low_noise(spark, tables):
    rng = np.random.default_rng(4)
    profits = rng.random(3_000).round(2)
    errors = rng.normal(0, 0.004, 3_000)
    rows = [
        make_ledger_row_for_month(
            n % 12, profit=90_000_000 + profit, sales=300 + 2 * profit + n % 12 + error
        )
        for n, (profit, error) in enumerate(zip(profits, errors))
    ]
    sales_df = inputs.labelled_rows(spark, tables(order_ledger=rows + rows[:1] * 1_500))
    fit = least_absolute.least_absolute_fit(sales_df, max_passes=8).first()
    min_mae = brute_force.approximate_min_mae(sales_df.toPandas())
    assert fit.settled and fit.mae == pytest.approx(min_mae, rel=1e-3)


def test_least_absolute_fit_matches_reference_on_full_ledger(spark, medium_dir, output):
    complete_rows = brute_force.load_labelled_rows(medium_dir).dropna(
        subset=["quantity", "profit"]
    )
    expected = [
        (category, len(rows), brute_force.approximate_min_mae(rows))
        for category, rows in complete_rows.groupby("category")
        if len(rows) >= 30
    ]
    fits_df = pricing.least_absolute_fit(spark, medium_dir, output)
    assert pd.read_parquet(f"{output}/fits").settled.all()
    assert_rows_equal(fits_df.select("category", "row_count", "mae"), expected, 1e-3)


def test_least_absolute_fit_reports_non_convergence(spark, hard_categories, caplog):
    sales_df = inputs.labelled_rows(spark, hard_categories)
    fits = least_absolute.least_absolute_fit(sales_df, max_passes=1).toPandas()
    assert len(fits) == 10 and not fits.settled.all()
    assert "not settled" in caplog.text


def assert_fitted_totals_match(cells: pd.DataFrame) -> None:
    cells = cells.assign(fitted=cells.units * cells.fitted_price)
    for dimension in DIMENSIONS:
        totals = cells.groupby(dimension)[["fitted", "total_sales"]].sum()
        np.testing.assert_allclose(totals.fitted, totals.total_sales, rtol=1e-9)


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
def test_price_factors_are_multiplicative_and_match_marginal_totals(
    spark, data_dir, output
):
    cells = pricing.sales_factor_fit(spark, data_dir, output).toPandas()
    assert_fitted_totals_match(cells)
    grouped_sales = (
        brute_force.load_labelled_rows(data_dir)
        .query("quantity > 0")
        .groupby(list(DIMENSIONS))
    )
    actual_totals = cells.set_index(list(DIMENSIONS)).sort_index()[
        ["units", "total_sales"]
    ]
    np.testing.assert_allclose(
        actual_totals, grouped_sales[["quantity", "sales"]].sum()
    )

    factors = pd.read_parquet(f"{output}/factors").set_index(
        ["dimension", "level_name"]
    )
    cell_factors = [
        factors.factor[name][cells[name].astype(str)].to_numpy() for name in DIMENSIONS
    ]
    np.testing.assert_allclose(np.prod(cell_factors, axis=0), cells.fitted_price)
    assert factors.settled.all()


def test_price_factors_converge_for_sparsely_connected_segments(spark, tables):
    bulk_fields = {"quantity": 1_000_000, "sales": 9_000_000}
    rows = [
        make_ledger_row_for_month(0, region="A", category="a", **bulk_fields),
        make_ledger_row_for_month(0, region="B", category="b", **bulk_fields),
        make_ledger_row_for_month(0, region="A", category="b", sales=5_000),
        make_ledger_row_for_month(1, region="B", category="a", sales=0.01),
        make_ledger_row_for_month(7, region="alone", category="alone"),
    ]
    cells = pricing.sales_factor_fit(spark, tables(order_ledger=rows)).toPandas()
    assert_fitted_totals_match(cells)
    np.testing.assert_allclose(
        cells.fitted_price, cells.total_sales / cells.units, rtol=1e-6
    )


def test_price_factors_converge_for_five_thousand_sparsely_connected_levels(
    spark, tables
):
    bulk_rows = [
        make_ledger_row_for_month(
            0, region=f"R{n}", category=f"C{n}", quantity=100_000, sales=900_000 + n
        )
        for n in range(2_500)
    ]
    linking_rows = [
        make_ledger_row_for_month(0, region=f"R{n // 2}", category=f"C{n}", sales=500)
        for n in range(1, 2_500)
    ]
    cells = pricing.sales_factor_fit(
        spark, tables(order_ledger=bulk_rows + linking_rows)
    ).toPandas()
    assert_fitted_totals_match(cells)
    np.testing.assert_allclose(
        cells.fitted_price, cells.total_sales / cells.units, rtol=1e-4
    )


def test_distributed_price_factors_match_local_fit(spark, tables, monkeypatch):
    rows = [
        make_ledger_row_for_month(
            0,
            region=f"R{n % 2}",
            category=f"C{n // 2}",
            quantity=90 + n,
            sales=900 + n * n,
        )
        for n in range(4)
    ]
    sales_df = inputs.dated_sales(spark, tables(order_ledger=rows))
    local_fit = fit_price_factors(sales_df)
    monkeypatch.setattr(cell_tables, "LOCAL_CELLS", 2)
    distributed_fit = fit_price_factors(sales_df)
    assert distributed_fit.settled
    assert_rows_equal(distributed_fit.cells, to_tuples(local_fit.cells))
    assert_rows_equal(distributed_fit.factors, to_tuples(local_fit.factors))


def test_price_factor_fit_reports_non_convergence(spark, awkward_dir, caplog):
    assert not fit_price_factors(
        inputs.dated_sales(spark, awkward_dir), max_passes=1
    ).settled
    assert "not settled" in caplog.text


def test_distributed_clipping_of_large_products_matches_sql(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(price_outliers, "PRICES_PER_TASK", 40)
    actual = pricing.unit_price_clipping(spark, awkward_dir)
    assert_matches_sql(actual, awkward_dir, pricing_sql.UNIT_PRICE_CLIPPING)


def test_clipped_rows_are_written_for_review(spark, tables, output):
    input_dir = tables(
        order_ledger=[
            make_ledger_row(sales=sales) for sales in [10] * 40 + [100, 100, 10_000]
        ]
    )
    assert_rows_equal(
        pricing.unit_price_clipping(spark, input_dir, output),
        [("Spade", 43, 3, 2, 10.0)],
    )
    assert sorted(pd.read_parquet(f"{output}/removed").unit_price) == [100, 100, 10_000]


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    forecast = pricing.monthly_sales_forecast(spark, medium_dir).toPandas()
    rows = brute_force.load_labelled_rows(medium_dir)
    monthly_sales = (
        rows.groupby(["region", "category", "order_year", "order_month"])
        .sales.sum()
        .to_dict()
    )
    assert len(forecast) == 24 * len({key[:2] for key in monthly_sales})
    assert forecast.forecast_sales.between(0, 1e9).all()
    assert forecast[~forecast.is_backtest].actual_sales.isna().all()

    backtest = forecast[forecast.is_backtest]
    keys = zip(backtest.region, backtest.category, backtest.month_start)
    month_keys = [
        (region, category, start.year, start.month) for region, category, start in keys
    ]
    np.testing.assert_allclose(
        backtest.actual_sales, [monthly_sales.get(month, 0) for month in month_keys]
    )
    naive_forecast = [
        monthly_sales.get((*series, year - 1, month), 0)
        for *series, year, month in month_keys
    ]
    total_abs_error = (backtest.actual_sales - backtest.forecast_sales).abs().sum()
    assert total_abs_error < 0.9 * (backtest.actual_sales - naive_forecast).abs().sum()


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark, tables):
    def compute_sales(month: int) -> float:
        return 1000 * 1.2 ** (month / 12) * (2 if month % 12 == 11 else 1)

    rows = [
        make_ledger_row_for_month(month, sales=compute_sales(month))
        for month in range(48)
        if month != 13
    ]
    forecast_df = pricing.monthly_sales_forecast(spark, tables(order_ledger=rows))
    actual = forecast_df.toPandas().sort_values("month_start")
    assert actual.month_start.iloc[0] == date(2023, 1, 1)
    np.testing.assert_allclose(
        actual.forecast_sales, list(map(compute_sales, range(36, 60))), rtol=1e-4
    )

    holdout_rows = [
        make_ledger_row_for_month(40, sales=900_000),
        make_ledger_row_for_month(41, region="New", category="New"),
    ]
    refit_df = pricing.monthly_sales_forecast(
        spark, tables(order_ledger=rows + holdout_rows)
    )
    before_df, after_df = [
        df.where("is_backtest").drop("actual_sales") for df in (forecast_df, refit_df)
    ]
    assert_rows_equal(after_df.where("region = 'North'"), to_tuples(before_df))
    assert [
        row.forecast_sales for row in after_df.where("region = 'New'").collect()
    ] == [0] * 12


def forecast_next_year_sales(spark, tables, rows: list[dict]) -> float:
    forecast = pricing.monthly_sales_forecast(
        spark, tables(order_ledger=rows)
    ).toPandas()
    return forecast.query("not is_backtest and region == 'North'").forecast_sales.sum()


def test_oldest_months_influence_forecast(spark, tables):
    def make_ten_year_history(early_sales: int) -> list[dict]:
        return [
            make_ledger_row_for_month(n, sales=early_sales if n < 48 else 1_000)
            for n in range(120)
        ]

    assert forecast_next_year_sales(
        spark, tables, make_ten_year_history(1_000)
    ) == pytest.approx(12_000)
    assert (
        11_000
        < forecast_next_year_sales(spark, tables, make_ten_year_history(900_000))
        < 11_990
    )


@pytest.mark.parametrize(
    "orders, strays", [(1, [32 * 12]), (200, range(100, 90_000, 900))]
)
def test_forecast_is_robust_to_outlier_years(spark, tables, orders, strays):
    rows = [
        make_ledger_row_for_month(month, sales=1_000 / orders) for month in range(48)
    ] * orders
    outlier_rows = [
        make_ledger_row_for_month(month, region="South", sales=5) for month in strays
    ]
    assert forecast_next_year_sales(
        spark, tables, rows + outlier_rows
    ) == pytest.approx(12_000, rel=0.08)


@pytest.mark.parametrize("last_month, row_count", [(34, 0), (35, 24), (40_000, 24)])
def test_forecast_requires_history_spanning_three_years(
    spark, tables, last_month, row_count
):
    input_dir = tables(
        order_ledger=[
            make_ledger_row_for_month(0),
            make_ledger_row_for_month(12, sales=900),
            make_ledger_row_for_month(last_month),
        ]
    )
    forecast = pricing.monthly_sales_forecast(spark, input_dir).toPandas()
    assert len(forecast) == row_count and forecast.forecast_sales.between(0, 1e4).all()


@pytest.mark.parametrize("data_dir", ["hollow", "empty"], indirect=True)
@pytest.mark.parametrize(
    "job",
    [
        "product_models",
        "least_absolute_fit",
        "sales_factor_fit",
        "monthly_sales_forecast",
    ],
)
def test_returns_empty_without_usable_training_data(spark, data_dir, job):
    assert JOBS[job](spark, data_dir).collect() == []
