"""Tests that sketch and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tests.compare import assert_rows_equal, run_sql, run_sql_to_pandas, to_tuples
from tests.shop import make_ledger_row
from tillroll.operators import bootstrap, sketches
from tillroll.plans import cleaning, cleaning_sql, exploration
from tillroll.plans.inputs_sql import distinct_orders_sql

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "hollow", "empty"], indirect=True
)

LEDGER_SQL = """SELECT * REPLACE (sales::DOUBLE AS sales, profit::DOUBLE AS profit) FROM order_ledger"""


@parametrize_datasets
def test_approx_clean_sales_differs_only_in_imputed_medians(spark, data_dir):
    actual_df = cleaning.approx_clean_sales(spark, data_dir)
    exact = run_sql(data_dir, cleaning_sql.CLEAN_SALES).drop_columns(
        ["profit", "quantity"]
    )
    assert_rows_equal(actual_df.select(exact.column_names), to_tuples(exact))

    typed_pdf = run_sql_to_pandas(data_dir, distinct_orders_sql("raw_orders"))
    valid_pdf = typed_pdf.dropna(subset=["order_date", "sales"])
    actual_pdf = actual_df.toPandas()
    for name in ("profit", "quantity"):
        fill_values, values = (
            set(actual_pdf[name][actual_pdf[f"{name}_filled"]]),
            valid_pdf[name].dropna(),
        )
        assert len(fill_values) == (0 < len(values) < len(valid_pdf))
        assert all(
            max((values < fill).mean(), (values > fill).mean()) <= 0.501
            for fill in fill_values
        )
        assert set(actual_pdf[name][~actual_pdf[f"{name}_filled"]].dropna()) <= set(
            values
        )


@parametrize_datasets
def test_approx_product_statistics_are_within_error_bounds(spark, data_dir):
    grouped_values = run_sql(
        data_dir,
        f"""SELECT product_name, name, list(value)
            FROM (UNPIVOT ({LEDGER_SQL}) ON sales, profit, quantity) GROUP BY ALL""",
    )
    expected = {
        (product, name): np.array(numbers)
        for product, name, numbers in to_tuples(grouped_values)
    }
    actual = exploration.approx_describe_numeric(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for product, name, count, mean, minimum, *quartiles, maximum in actual:
        values = expected[product, name]
        assert (count, minimum, maximum) == (len(values), values.min(), values.max())
        assert mean == pytest.approx(values.mean())
        for quantile, estimate in zip([0.25, 0.5, 0.75], quartiles):
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values > estimate).sum() <= (1.002 - quantile) * count + 1


@parametrize_datasets
def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT product_name)
           FROM (SELECT *, order_date::TEXT AS day, unnest([day[:7], day[:4], 'all']) AS period
                 FROM order_ledger WHERE order_date IS NOT NULL)
           GROUP BY period""",
    )
    actual = sorted(exploration.approx_distinct_counts(spark, data_dir).collect())
    for estimate, expected in zip(actual, sorted(to_tuples(exact)), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def assert_best_sellers(actual_df, sales, min_share: float, max_error: float) -> None:
    total = sales.sum()
    estimates = {row.product_name: row for row in actual_df.collect()}
    assert set(sales[sales >= min_share * total].index) <= estimates.keys()
    for name, row in estimates.items():
        assert sales[name] >= (min_share - max_error) * total
        assert -1e-6 <= sales[name] - row.estimated_sales <= max_error * total
        assert row[2:] == pytest.approx((row.estimated_sales / total, total), rel=1e-12)


@parametrize_datasets
def test_approx_top_products_are_within_error_bounds(spark, data_dir):
    sales = (
        run_sql_to_pandas(data_dir, LEDGER_SQL)
        .query("sales > 0")
        .groupby("product_name")
        .sales.sum()
    )
    assert_best_sellers(
        exploration.approx_top_products(spark, data_dir), sales, 0.005, 0.0005
    )


def test_approx_top_products_with_far_more_products_than_counters(spark):
    ledger_df = spark.range(0, 700_000, numPartitions=3).selectExpr(
        "string(IF(id % 3 = 0, floor(log2(id % 1000 + 1)), -id)) AS product_name",
        "CAST(1 + id % 7 AS decimal(10,2)) AS sales",
    )
    totals_pdf = (
        ledger_df.groupBy("product_name")
        .sum("sales")
        .toPandas()
        .set_index("product_name")
    )
    actual_df = sketches.approx_top_products(ledger_df, share=0.02, counters=100)
    assert actual_df.count() >= 4
    assert_best_sellers(actual_df, totals_pdf.squeeze().astype(float), 0.02, 0.01)


def assert_matches_reference_bootstrap(actual, data_dir: str) -> None:
    ledger_pdf = run_sql_to_pandas(data_dir, LEDGER_SQL).dropna(subset="sales")
    rng = np.random.default_rng(0)
    assert len(actual) == ledger_pdf.region.nunique() + ledger_pdf.category.nunique()
    for dimension, level, row_count, total, low, high in actual:
        sales = ledger_pdf.sales[ledger_pdf[dimension] == level].to_numpy()
        assert (row_count, total) == (len(sales), pytest.approx(sales.sum()))
        resampled_totals = rng.choice(sales, (10_000, len(sales))).sum(axis=1)
        bounds = np.percentile(resampled_totals, [0.5, 5, 95, 99.5]) + [
            -1e-6,
            1e-6,
            -1e-6,
            1e-6,
        ]
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@pytest.mark.parametrize(
    "data_dir", ["small", "awkward", "hollow", "empty"], indirect=True
)
def test_confidence_intervals_match_reference_bootstrap(spark, data_dir):
    actual = exploration.sales_total_intervals(spark, data_dir).collect()
    assert_matches_reference_bootstrap(actual, data_dir)


def test_binned_confidence_intervals_are_accurate_and_deterministic(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(bootstrap, "BINS_PER_DOUBLING", 2)
    ledger_df = spark.read.parquet(f"{small_dir}/order_ledger.parquet")
    actual = bootstrap.bootstrap_total_intervals(ledger_df).collect()
    assert_matches_reference_bootstrap(actual, small_dir)
    assert_rows_equal(
        bootstrap.bootstrap_total_intervals(ledger_df.repartition(5)), actual, 0
    )


def test_confidence_intervals_for_near_constant_sales(spark, tables):
    input_dir = tables(
        order_ledger=[make_ledger_row(sales=50_000)] * 150
        + [make_ledger_row(sales=50_000.01)]
    )
    actual = exploration.sales_total_intervals(spark, input_dir).collect()
    assert_matches_reference_bootstrap(actual, input_dir)


def test_constant_sales_have_zero_width_confidence_interval(spark, tables):
    input_dir = tables(order_ledger=[make_ledger_row(sales=0.1, category=None)] * 7)
    expected = [("region", "North", 7, 0.7, 0.7, 0.7)]
    assert_rows_equal(exploration.sales_total_intervals(spark, input_dir), expected, 0)
