"""Tests for cleaning and reporting edge cases, using inputs small enough to verify by hand."""

import unicodedata
from collections import defaultdict
from datetime import date

import pytest

from tests.compare import assert_rows_equal, run_sql, to_tuples
from tests.shop import (
    INVALID_NUMBERS,
    EDGE_CASE_NUMBERS,
    make_ledger_row,
    make_raw_order,
    make_prediction_request,
)
from tillroll.operators.imputation import load_fill_values
from tillroll.plans import cleaning, exploration, modelling, reporting
from tillroll.plans.inputs_sql import LABEL_FIELDS


def test_coerce_numeric_parses_valid_numbers_and_flags_invalid_ones(spark, tables):
    orders = [
        make_raw_order(order_id=text, sales=text)
        for text in EDGE_CASE_NUMBERS + INVALID_NUMBERS
    ]
    actual = cleaning.coerce_numeric(spark, tables(raw_orders=orders))
    expected = [(text, float(text), 0) for text in EDGE_CASE_NUMBERS]
    expected += [(text, None, 1) for text in INVALID_NUMBERS]
    assert_rows_equal(
        actual.select("order_id", "sales", "unreadable_fields"), expected, 0
    )


def test_imputation_statistics_include_returns_but_exclude_duplicates_and_undated_rows(
    spark, tables
):
    orders = [
        make_raw_order(order_id="gaps", region=None, profit=None, quantity="two"),
        make_raw_order(
            order_id="return", region="East", sales="-5", profit="1", quantity="2"
        ),
        make_raw_order(order_id="repeated", region="West", profit="4", quantity="3"),
        make_raw_order(order_id="repeated", region="West", profit="4.0", quantity=" 3"),
        make_raw_order(
            order_id="undated",
            region="West",
            order_date="soon",
            profit="99",
            quantity="99",
        ),
    ]
    clean_df = cleaning.clean_sales(spark, tables(raw_orders=orders))
    expected = [("gaps", "East", 2.5, 2.5), ("repeated", "West", 4.0, 3.0)]
    assert_rows_equal(
        clean_df.select("order_id", "region", "profit", "quantity"), expected
    )


def test_dashboard_sums_exactly_and_rounds_half_to_even(spark, tables):
    # With doubles, 0.1 + 0.2 exceeds 0.3 and the mean (0.165) is just above the rounding midpoint.
    sales = [("B", "0.1"), ("B", "0.2"), ("A", "0.3"), (None, "0.06")]
    orders = [
        make_raw_order(region=region, sales=amount, profit="0.00125")
        for region, amount in sales
    ]
    summary_df = reporting.dashboard_summary(spark, tables(raw_orders=orders))
    assert_rows_equal(summary_df, [(0.66, 0.0, 0.16, "Garden", "A")], 0)


def test_mean_profits_round_half_away_from_zero_and_ties_share_ranks(spark, tables):
    profits = {
        "up": [0.02, 0.03, None],
        "same": [0.03],
        "down": [-0.02, -0.03],
        None: [None],
    }
    profits["just under"] = [0.01] * 10_000 + [0] * 10_001
    rows = [
        make_ledger_row(category=name, profit=profit)
        for name, values in profits.items()
        for profit in values
    ]
    assert_rows_equal(
        reporting.avg_profit_by_category(spark, tables(order_ledger=rows)),
        [
            ("up", 0.03, 1),
            ("same", 0.03, 1),
            ("just under", 0.0, 3),
            ("down", -0.03, 4),
            (None, None, 5),
        ],
    )


def test_top_products_breaks_ties_by_name(spark, tables):
    rows = [
        make_ledger_row(product_name=name) for name in ["f", "é", "c", None, "Z", "a"]
    ]
    top_products_df = reporting.top_products(spark, tables(order_ledger=rows))
    assert_rows_equal(
        top_products_df.select("sales_rank", "product_name"),
        enumerate([None, "Z", "a", "c", "f"], 1),
    )


def test_empty_month_is_zero_filled_in_trend_but_omitted_from_revenue_report(
    spark, tables
):
    order_dates = [date(2023, 1, 31), date(2023, 3, 1), None]
    input_dir = tables(
        order_ledger=[make_ledger_row(order_date=day) for day in order_dates]
    )
    expected_trend = [
        (date(2023, month, 1), month % 2, month % 2 * 10.0) for month in (1, 2, 3)
    ]
    assert_rows_equal(reporting.monthly_sales_trend(spark, input_dir), expected_trend)
    expected_revenue = [(None, 10.0, 1), ("2023-01", 10.0, 2), ("2023-03", 10.0, 3)]
    assert_rows_equal(reporting.monthly_revenue(spark, input_dir), expected_revenue)


def test_requests_use_imputer_and_encoder_fitted_on_ledger(spark, tables, output):
    input_dir = tables(
        order_ledger=[
            make_ledger_row(region="West", profit=None),
            make_ledger_row(quantity=4, profit=None),
        ],
        score_requests=[
            make_prediction_request(1, region=None, quantity="?"),
            make_prediction_request(2, region="Atlantis"),
        ],
    )
    expected = [(1, [1, 0, 1, 2.5, 5]), (2, [0, 0, 1, 2, 5])]
    assert_rows_equal(modelling.assemble_features(spark, input_dir), expected)
    modelling.fitted_imputer(spark, input_dir, output)
    fill_values = load_fill_values(spark, f"{output}/fill_values")
    assert fill_values == {"region": "North", "category": "Garden", "quantity": 2.5}


@pytest.mark.parametrize("data_dir", ["medium", "awkward", "empty"], indirect=True)
def test_spelling_variants_map_to_most_frequent_spelling(spark, data_dir):
    spellings = run_sql(
        data_dir,
        f"""SELECT name, value, count(*), coalesce(sum(sales), 0)::DOUBLE
            FROM (UNPIVOT order_ledger ON {LABEL_FIELDS}) GROUP BY ALL ORDER BY count(*) DESC, value""",
    )
    spelling_groups = defaultdict(list)
    for column, text, *totals in to_tuples(spellings):
        spelling_groups[
            column, unicodedata.normalize("NFKC", text.strip(" ")).lower()
        ].append((text, totals))
    expected = [
        (column, text, canonical, *totals)
        for (column, _), ((canonical, _), *variants) in spelling_groups.items()
        for text, totals in variants
    ]
    assert_rows_equal(exploration.spelling_variants(spark, data_dir), expected)
