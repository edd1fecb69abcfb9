"""Tests that folds and holdouts are exactly sized, representative and independent of partitioning."""

import re
from collections import Counter
from unittest.mock import Mock, patch

import pytest

from tests.compare import assert_rows_equal, run_sql, to_tuples
from tillroll.functions.buckets import row_hash
from tillroll.models import splitting
from tillroll.plans import inputs, modelling
from tillroll.plans.inputs_sql import LABELLED_ROWS


@pytest.mark.parametrize(
    "data_dir", ["medium", "awkward", "hollow", "empty"], indirect=True
)
def test_holdout_is_a_fifth_of_all_labelled_rows(spark, data_dir):
    split = modelling.train_test_split(spark, data_dir).toArrow()
    columns = split.column_names[:-1]
    expected = run_sql(data_dir, f"SELECT {', '.join(columns)} FROM ({LABELLED_ROWS})")
    assert_rows_equal(split.select(columns), to_tuples(expected))
    assert sum(split["is_test"].to_pylist()) == -(-split.num_rows // 5)


def test_large_groups_are_proportionally_represented_in_holdout(spark, medium_dir):
    split = modelling.train_test_split(spark, medium_dir).toPandas()
    for column in ("region", "category"):
        group_stats = (
            split.groupby(column).is_test.agg(["size", "mean"]).query("size >= 2000")
        )
        assert len(group_stats) and group_stats["mean"].between(0.17, 0.23).all()


def test_split_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    df = inputs.labelled_rows(spark, awkward_dir)
    baseline = to_tuples(splitting.train_test_split(df).rows)
    assert_rows_equal(splitting.train_test_split(df.repartition(7)).rows, baseline, 0)
    assert Counter(to_tuples(splitting.train_test_split(df, seed=1).rows)) != Counter(
        baseline
    )


@pytest.mark.parametrize("row_count", [1, 4, 5, 13, 20_002])
def test_remainder_rows_are_assigned_to_first_folds(spark, row_count):
    split = splitting.assign_folds(spark.range(row_count))
    assert split.row_count == row_count
    fold_sizes = dict(split.rows.groupBy("fold").count().collect())
    assert fold_sizes == Counter(i % 5 + 1 for i in range(row_count))


def test_large_duplicate_group_is_split_proportionally(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 700)
    df = spark.range(30_000).selectExpr("IF(id < 10000, NULL, id) AS id")
    split = splitting.train_test_split(df).rows.toPandas()
    assert (len(split), split.is_test.sum()) == (30_000, 6_000)
    assert split[split.id.isna()].is_test.mean() == pytest.approx(0.2, abs=0.02)


def test_distinct_rows_skip_partial_aggregation_before_shuffle(
    spark, monkeypatch, capsys
):
    df = spark.range(300).selectExpr("string(id % 3) AS region", "id / 7 AS sales")
    monkeypatch.setattr(splitting, "stage", stage_spy := Mock(wraps=splitting.stage))
    splitting.assign_folds(df)
    stage_spy.call_args.args[0].explain()
    operators_top_down = re.findall("partial_count|Exchange", capsys.readouterr().out)
    assert operators_top_down == ["partial_count", "Exchange"]


def test_large_duplicate_group_is_not_shuffled_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 700)
    df = spark.range(10_500).selectExpr("IF(id < 10000, NULL, id) AS id")
    df_class = type(df)
    with patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as repartition_spy:
        assert splitting.assign_folds(df).row_count == 10_500
    assert max(call.args[0].count() for call in repartition_spy.call_args_list) <= 500


@pytest.mark.parametrize("copies_per_task", [splitting.COPIES_PER_TASK, 30])
def test_folds_match_ntile_over_hash_of_row_and_duplicate_index(
    spark, monkeypatch, copies_per_task
):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", copies_per_task)
    special_value_expr = "array(0D, double('-0.0'), double('NaN'), NULL)[int(id % 4)]"
    df = spark.range(1_000).selectExpr(
        "nullif(string(id % 3), '0') AS region",
        f"IF(id < 500, {special_value_expr}, id % 210) AS sales",
    )
    duplicate_index_expr = (
        "bigint(row_number() OVER (PARTITION BY region, sales ORDER BY sales)) AS copy"
    )
    hash_col = row_hash([*df.columns, "copy"], splitting.SEED)
    hashed_df = df.selectExpr("*", duplicate_index_expr).withColumn("draw", hash_col)
    expected = hashed_df.selectExpr(*df.columns, "ntile(5) OVER (ORDER BY draw)")
    actual = splitting.assign_folds(df).rows
    assert actual.count() == 1_000 and actual.exceptAll(expected).collect() == []
