"""Hand-computed test cases for jobs that are otherwise validated against their reference SQL."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal
from tests.shop import (
    make_ledger_row,
    csv_line,
    make_raw_order,
    make_prediction_request,
    make_csv_line_rows,
)
from tillroll.plans import cleaning, exploration, loading, modelling, reporting, streams
from tillroll.schemas import HEADER_LINE, ORDER_COLUMNS


def test_dedup_compares_numbers_by_value_and_strings_exactly(spark, tables):
    quantities = ["3", "3.0", " 3", "x", "y", None, None]
    orders = [
        *[make_raw_order(quantity=text) for text in quantities],
        make_raw_order(quantity="3", region="north"),
    ]
    result_df = cleaning.dedup_rows(spark, tables(raw_orders=orders)).select(
        "quantity", "copies"
    )
    assert_rows_equal(result_df, [(" 3", 3), ("x", 1), ("y", 1), (None, 2), ("3", 1)])


def test_drop_missing_requires_only_date_and_sales(spark, tables):
    valid_order = make_raw_order(order_id=None, sales="-1", profit="?")
    orders = [
        valid_order,
        valid_order,
        make_raw_order(sales="$5"),
        make_raw_order(sales=None),
        make_raw_order(order_date="2023-02-29"),
    ]
    result_df = cleaning.drop_missing(spark, tables(raw_orders=orders))
    assert_rows_equal(
        result_df.select("order_id", "sales", "profit"), [(None, -1.0, None)] * 2
    )


def test_impute_mode_breaks_ties_by_smallest_value_and_skips_all_null_columns(
    spark, tables
):
    orders = [
        make_raw_order(region=region, category=None) for region in ["b", "B", None]
    ]
    result_df = cleaning.impute_mode(spark, tables(raw_orders=orders))
    expected = [("b", None, 0), ("B", None, 0), ("B", None, 1)]
    assert_rows_equal(result_df.select("region", "category", "filled_fields"), expected)


def test_impute_median_interpolates_for_even_count(spark, tables):
    rows = [
        make_ledger_row(quantity=quantity, profit=None)
        for quantity in [1, 1, 2, 90, None]
    ]
    result_df = cleaning.impute_median(spark, tables(order_ledger=rows)).filter(
        "quantity_filled"
    )
    assert_rows_equal(
        result_df.select("quantity", "profit", "profit_filled"), [(1.5, None, False)]
    )


def test_filter_positive_requires_positive_sales_and_quantity_but_not_profit(
    spark, tables
):
    invalid_rows = [
        make_ledger_row(sales=0),
        make_ledger_row(sales=None),
        make_ledger_row(quantity=-1),
        make_ledger_row(quantity=None),
    ]
    data_dir = tables(
        order_ledger=[make_ledger_row(order_id="loss", profit=-3), *invalid_rows]
    )
    assert_rows_equal(
        cleaning.filter_positive(spark, data_dir).select("order_id"), [("loss",)]
    )


def test_period_mismatch_is_flagged_only_when_both_values_are_non_null(spark, tables):
    cases = {
        "same": ({}, False),
        "month": ({"order_month": 4}, True),
        "year alone": ({"order_year": 2023, "order_month": None}, True),
        "undated": ({"order_date": None}, False),
        "unbooked": ({"order_year": None, "order_month": None}, False),
    }
    rows = [
        make_ledger_row(order_id=name, **fields) for name, (fields, _) in cases.items()
    ]
    result_df = cleaning.date_features(spark, tables(order_ledger=rows))
    expected = [(name, flag) for name, (_, flag) in cases.items()]
    assert_rows_equal(result_df.select("order_id", "booked_elsewhere"), expected)


def test_dashboard_totals_reconcile_with_clean_table(spark, tables):
    orders = [
        *[make_raw_order(sales="100")] * 3,
        make_raw_order(sales="20", profit=None),
        make_raw_order(sales="4", order_date=None),
        make_raw_order(sales="-1"),
        make_raw_order(sales="7", region=None),
    ]
    # 303 + 20 - 200 - 4 + 1 = 120
    expected = [("North", 303, 20, 200, 4, -1, 120), (None, 7, 0, 0, 0, 0, 7)]
    actual = cleaning.dashboard_reconciliation(
        spark, tables(raw_orders=orders)
    ).collect()
    assert set(actual) == set(expected)


def test_extreme_amounts_do_not_overflow_totals(spark, tables):
    data_dir = tables(
        raw_orders=[
            make_raw_order(sales="1e305", profit="-1.7e308"),
            make_raw_order(region="South"),
        ]
    )
    expected_summary = (1e305, -1.7e308, 5e304, "Garden", "North")
    assert_rows_equal(reporting.dashboard_summary(spark, data_dir), [expected_summary])
    assert_rows_equal(
        streams.stream_dashboard_summary(spark, data_dir), [(2, *expected_summary)]
    )
    expected_top_groups = [("category", "Garden", 1e305), ("region", "North", 1e305)]
    assert_rows_equal(reporting.best_group(spark, data_dir), expected_top_groups)
    expected_reconciliation = [
        ("North", 1e305, *[0.0] * 4, 1e305),
        ("South", 10.0, *[0.0] * 4, 10.0),
    ]
    assert_rows_equal(
        cleaning.dashboard_reconciliation(spark, data_dir), expected_reconciliation
    )


def test_order_id_conflicts_ignore_duplicates_and_null_ids_but_not_null_fields(
    spark, tables
):
    versions = [
        make_raw_order(),
        make_raw_order(sales="10.0"),
        make_raw_order(sales="12", region=None),
        make_raw_order(sales="tbd"),
    ]
    non_conflicting = [
        *[make_raw_order(order_id="A-2")] * 2,
        make_raw_order(order_id=None),
        make_raw_order(order_id=None, sales="5"),
    ]
    result_df = cleaning.order_id_conflicts(
        spark, tables(raw_orders=versions + non_conflicting)
    )
    assert_rows_equal(result_df, [("A-1", 3, 4, "region,sales", 10.0, 12.0)])


def test_null_counts_exclude_empty_and_unparseable_strings(spark, tables):
    orders = [
        make_raw_order(region=None, sales="?"),
        make_raw_order(region=None, category="", profit=None),
    ]
    actual = dict(exploration.null_counts(spark, tables(raw_orders=orders)).collect())
    assert actual == dict.fromkeys(ORDER_COLUMNS, 0) | {"region": 2, "profit": 1}


def test_correlations_use_pairwise_complete_rows(spark, tables):
    values = [(1, 1, 4), (2, 3, 3), (3, 2, 2), (4, None, 1)]
    rows = [
        make_ledger_row(sales=sales, profit=profit, quantity=quantity)
        for sales, profit, quantity in values
    ]
    actual = exploration.correlation_matrix(spark, tables(order_ledger=rows)).collect()
    matrix = {(a, b): (count, value) for a, b, count, value in actual}
    assert len(matrix) == 25 and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    assert matrix["sales", "profit"] == (3, pytest.approx(0.5))
    assert matrix["sales", "quantity"] == (4, pytest.approx(-1))
    assert (matrix["profit", "profit"], matrix["order_year", "order_year"]) == (
        (3, 1),
        (4, None),
    )


def test_spelling_variants_treat_non_printing_characters_as_significant(spark, tables):
    regions = ["North"] * 2 + [
        " NORTH",
        "Nor\x01th",
        "No\x01rth",
        "Nor\x02th",
        "North​",
    ]
    data_dir = tables(
        order_ledger=[make_ledger_row(region=region) for region in regions]
    )
    expected = [("region", " NORTH", "North", 1, 10.0)]
    assert_rows_equal(exploration.spelling_variants(spark, data_dir), expected)


@pytest.fixture
def export(tables) -> str:
    """Raw orders that yield three rows after cleaning.

    The duplicate and the return are dropped, and nulls are imputed with North, Garden and 2.
    """
    orders = [
        make_raw_order(),
        make_raw_order(),
        make_raw_order(
            order_id="A-2", region=None, category=None, sales="0.125", profit=None
        ),
        make_raw_order(
            order_id="A-3", region="north", category="Toys", sales="5", profit="-1"
        ),
        make_raw_order(
            order_id="A-4", region="West", category="Toys ", sales="-5", profit="3"
        ),
    ]
    return tables(raw_orders=orders)


@pytest.mark.parametrize(
    "job, expected",
    [
        (exploration.sales_by_region, [("North", 10.125), ("north", 5.0)]),
        (exploration.sales_by_category, [("Garden", 10.125), ("Toys", 5.0)]),
        (exploration.profit_by_category, [("Garden", 4.0), ("Toys", -1.0)]),
        (
            reporting.dimension_values,
            [("region", "North", 1), ("region", "north", 2)]
            + [("category", "Garden", 1), ("category", "Toys", 2)],
        ),
    ],
)
def test_summaries_use_cleaned_export(spark, export, job, expected):
    assert_rows_equal(job(spark, export), expected)


def test_loaded_table_is_queryable_with_sql(spark, export, output):
    loading.table_sink(spark, export, output)
    result_df = spark.sql("SELECT order_id, profit, order_year FROM retail_sales")
    assert_rows_equal(
        result_df, [("A-1", 2.0, 2024), ("A-2", 2.0, 2024), ("A-3", -1.0, 2024)]
    )


def test_region_sales_ranks_ties_equally_and_includes_null_region(spark, tables):
    sales = [("A", 12), ("A", -2), ("B", 10), (None, 3), ("C", None)]
    data_dir = tables(
        order_ledger=[
            make_ledger_row(region=region, sales=amount) for region, amount in sales
        ]
    )
    expected = [("A", 10.0, 1), ("B", 10.0, 1), (None, 3.0, 3), ("C", None, 4)]
    assert_rows_equal(reporting.region_sales(spark, data_dir), expected)


def test_top_five_products_are_ranked_per_region_and_month(spark, tables):
    march_rows = [
        make_ledger_row(product_name=name)
        for name in ["f", "f", "e", "d", "c", "b", None]
    ]
    rows = [
        *march_rows,
        make_ledger_row(region=None, order_date=date(2024, 4, 1)),
        make_ledger_row(order_date=None),
    ]
    result_df = reporting.top_products_by_region_month(spark, tables(order_ledger=rows))
    expected = [
        ("North", "2024-03", *entry)
        for entry in enumerate(["f", None, "b", "c", "d"], 1)
    ]
    assert_rows_equal(
        result_df.drop("category", "total_sales"),
        [*expected, (None, "2024-04", 1, "Spade")],
    )


def test_rollup_distinguishes_null_product_name_from_subtotal(spark, tables):
    rows = [
        make_ledger_row(),
        make_ledger_row(product_name=None, sales=-2, profit=-1),
        make_ledger_row(profit=None),
    ]
    totals = (2, 1, 8.0, 1.0, 0.125)
    assert_rows_equal(
        reporting.product_profit_rollup(spark, tables(order_ledger=rows)),
        [
            (0, None, None, None, *totals),
            (1, "Garden", None, None, *totals),
            (2, "Garden", "Tools", None, *totals),
            (3, "Garden", "Tools", "Spade", 1, 0, 10.0, 2.0, 0.2),
            (3, "Garden", "Tools", None, 1, 1, -2.0, -1.0, None),
        ],
    )


def test_product_monthly_trend_zero_fills_missing_months(spark, tables):
    sales_by_date = {date(2023, 1, 5): 10, date(2024, 1, 31): 25, None: 99}
    rows = [
        make_ledger_row(order_date=order_date, sales=amount)
        for order_date, amount in sales_by_date.items()
    ]
    data_dir = tables(order_ledger=[*rows, make_ledger_row(product_name=None)])
    actual = [
        row[2:]
        for row in sorted(reporting.product_monthly_trend(spark, data_dir).collect())
    ]
    assert actual == [
        (10, None, None),
        (0, -10, None),
        *[(0, 0, None)] * 10,
        (25, 25, 15),
    ]


def test_seasonal_index_uses_full_ledger_date_range(spark, tables):
    rows = [
        make_ledger_row(order_date=date(2023, 1, 1), sales=20),
        make_ledger_row(order_date=date(2023, 6, 1), sales=6),
        make_ledger_row(order_date=date(2024, 1, 1), category=None),
    ]
    # Total sales of 26 over 13 months give a monthly mean of 2. January occurs twice.
    expected_by_month = dict.fromkeys(range(1, 13), (1, 0.0, 0.0)) | {
        1: (2, 10.0, 5.0),
        6: (1, 6.0, 3.0),
    }
    result_df = reporting.seasonal_index(spark, tables(order_ledger=rows))
    assert_rows_equal(
        result_df,
        [("Garden", month, *metrics) for month, metrics in expected_by_month.items()],
    )


def test_best_group_breaks_ties_by_name_and_excludes_nulls(spark, tables):
    orders = [
        make_raw_order(region=region, category=None)
        for region in ["b", "a", None, None]
    ]
    data_dir = tables(raw_orders=[*orders, make_raw_order(region="b", profit=None)])
    assert_rows_equal(reporting.best_group(spark, data_dir), [("region", "a", 10.0)])


def test_dashboard_slices_distinguish_null_region_from_grand_total(spark, tables):
    rows = [
        make_ledger_row(),
        make_ledger_row(region=None, sales=30),
        make_ledger_row(sales=None),
    ]
    slices_df = reporting.dashboard_slices(spark, tables(order_ledger=rows))
    assert slices_df.count() == 4 + 4 * 2
    assert_rows_equal(
        slices_df.filter("grouped_by IN ('all', 'region')").drop(
            "category", "order_year"
        ),
        [
            ("all", None, 2, 40.0, 4.0, 20.0),
            ("region", None, 1, 30.0, 2.0, 30.0),
            ("region", "North", 1, 10.0, 2.0, 10.0),
        ],
    )


def test_uploaded_records_preserve_line_numbers(spark, tables):
    lines = [HEADER_LINE, "", '"bad', "short", *[csv_line(make_raw_order())] * 5]
    data_dir = tables(
        order_csv_lines=make_csv_line_rows(7, lines)
        + make_csv_line_rows(8, [HEADER_LINE])
    )
    expected = [
        (7, 4, "short", *[None] * 8),
        *[(7, n, *make_raw_order().values()) for n in range(5, 10)],
    ]
    renamed_df = loading.rename_columns(spark, data_dir)
    assert renamed_df.columns == ["file_id", "line_no", *ORDER_COLUMNS]
    assert_rows_equal(renamed_df, expected)
    assert_rows_equal(loading.preview(spark, data_dir), expected[:5])


def test_one_hot_encoding_follows_sorted_category_order(spark, tables):
    rows = [
        make_ledger_row(region=region, category=None) for region in ["b", "C", "b", "a"]
    ]
    requests = [
        make_prediction_request(request_id, region=region)
        for request_id, region in enumerate(["C", "a", None, "c"])
    ]
    result_df = modelling.one_hot_encode(
        spark, tables(order_ledger=rows, score_requests=requests)
    )
    vectors = [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]]
    assert_rows_equal(
        result_df,
        [(request_id, vector, []) for request_id, vector in enumerate(vectors)],
    )
