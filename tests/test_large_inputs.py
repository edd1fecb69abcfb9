"""Tests for the code paths used on large or skewed tables, triggered by lowering their thresholds."""

import re
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, to_tuples
from tests.shop import make_raw_order
from tillroll.operators import joins, quantiles, ranking
from tillroll.plans import (
    loading,
    reporting,
)
from tillroll.sources import home_page


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("sort_limit", [3, 500, 100_000])
def test_quantiles_are_exact_at_any_bucket_refinement_depth(
    spark, monkeypatch, sort_limit
):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", sort_limit)
    rng = np.random.default_rng(1)
    samples = {
        "wide": rng.standard_cauchy(3_000),
        "neighbouring doubles": 1e6 + rng.integers(0, 2_000, 3_000) * np.spacing(1e6),
        "extremes": np.array([-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.7e308, 1.7e308]),
        "one value": np.full(900, 0.1),
    }
    values = pd.concat(
        pd.DataFrame(
            {"name": name, "value": sample, "weight": rng.integers(1, 4, len(sample))}
        )
        for name, sample in samples.items()
    )
    probabilities = [0, 0.025, 0.5, 0.75, 1]
    actual = quantiles.quantiles(
        spark.createDataFrame(values), ["name"], probabilities
    ).collect()
    assert len(actual) == len(samples)
    for name, count, estimates in actual:
        group = values[values.name == name]
        assert count == group.weight.sum()
        expected = np.quantile(group.value.repeat(group.weight), probabilities)
        np.testing.assert_allclose(estimates, expected, rtol=1e-15, atol=1e-320)


@pytest.mark.parametrize("descending", [False, True])
def test_distributed_rank_matches_single_partition_rank(spark, monkeypatch, descending):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 300)
    df = spark.range(2_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id % 401, 5)) AS amount"
    )
    sort_order = F.desc("amount") if descending else F.asc("amount")
    expected = df.withColumn("place", F.rank().over(Window.orderBy(sort_order)))
    assert_rows_equal(
        ranking.with_rank(df, "amount", "place", descending), to_tuples(expected)
    )


@pytest.fixture
def skewed(spark):
    return spark.range(0, 9_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS name", "id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(50).selectExpr(
        "IF(id < 2, 'hot', string(id)) AS name", "id AS extra"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    expected = to_tuples(skewed.join(lookup, "name", how))
    assert_rows_equal(joins.join_lookup(skewed, lookup, ["name"], how), expected)
    assert joins.join_lookup(skewed.limit(0), lookup, ["name"], how).isEmpty()


def test_lookup_is_broadcast_only_within_size_threshold(
    skewed, lookup, monkeypatch, capsys
):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(skewed, lookup, ["name"]), capsys
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", joins.estimate_size_bytes(lookup) - 1)
    plan = get_physical_plan(joins.join_lookup(skewed, lookup, ["name"]), capsys)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert {re.sub(r"#\w+", "", columns) for columns in broadcasts} == {"_key, _salt"}
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize(
    "job", [loading.preview, reporting.top_products_by_region_month]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, capsys, job):
    assert "5, Partial" in get_physical_plan(job(spark, small_dir), capsys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_physical_plan(reporting.monthly_sales_trend(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(order_date)]" in plan
    assert "ReadSchema: struct<order_date:date,sales:decimal(10,2)>" in plan


def test_home_page_cleans_raw_orders_once_for_menus_and_training(
    spark, tables, monkeypatch
):
    clean_sales_spy = Mock(wraps=reporting.clean_sales)
    for module in (reporting, home_page):
        monkeypatch.setattr(module, "clean_sales", clean_sales_spy)
    input_dir = tables(
        raw_orders=[
            make_raw_order(region="Kept"),
            make_raw_order(region="Dropped", sales="-1"),
        ]
    )
    assert reporting.home_page_record(spark, input_dir).first().regions == ["Kept"]
    assert clean_sales_spy.call_count == 1
