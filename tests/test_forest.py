"""Tests for random forest holdout accuracy, reproducibility, tuning and model selection."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal, to_tuples
from tests.shop import make_ledger_row, make_raw_order, make_prediction_request
from tillroll.models import selection
from tillroll.models.features import FEATURE_COLUMNS, fit_encoder
from tillroll.models.linear import fit_linear
from tillroll.plans import inputs, modelling
from tillroll.plans.catalogue import JOBS


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return inputs.holdout_split(spark, medium_dir)


@pytest.fixture(scope="module")
def model(split):
    return selection.fit_holdout_forest(split)


@pytest.fixture(scope="module")
def scored(model, split):
    return model.transform(split.rows).toPandas()


def test_default_forest_size(model, scored):
    assert model.tree_count == 150
    assert (
        max(tree.depth for subforest in model.groves for tree in subforest.trees) == 10
    )
    assert model.train_rows == (~scored.is_test).sum()


def test_holdout_accuracy(scored):
    test = scored[scored.is_test]
    _, _, mae, r2 = brute_force.metrics(test.sales, test.prediction)
    assert 0.85 < r2 < 0.99
    assert mae < test.sales.mean() / 5


def test_predictions_depend_only_on_features_and_stay_in_training_range(scored):
    train = scored[~scored.is_test]
    assert scored.prediction.between(train.sales.min(), train.sales.max()).all()
    assert (
        scored.groupby(list(FEATURE_COLUMNS), dropna=False).prediction.nunique().max()
        == 1
    )


def test_feature_importances_are_normalised_and_ranked(spark, model):
    assert sum(model.importances().values()) == pytest.approx(1)
    top_features = selection.top_feature_importances(spark, model).toPandas()
    assert top_features.importance_rank.tolist() == list(range(1, 11))
    assert top_features.importance.is_monotonic_decreasing
    assert (
        top_features.feature[0] == "Profit" and 0.4 < top_features.importance[0] < 0.85
    )
    assert "Quantity" in top_features.feature[:5].tolist()
    assert top_features.feature.str.startswith("Category: ").any()


def test_linear_model_has_no_feature_importances(spark, small_dir):
    linear_model = fit_linear(inputs.labelled_rows(spark, small_dir))
    assert selection.top_feature_importances(spark, linear_model).collect() == []


def test_holdout_rows_do_not_leak_into_training(spark, awkward_dir):
    split = inputs.holdout_split(spark, awkward_dir)
    corrupted_columns = {
        name: F.expr(f"IF(is_test, {value}, {name})")
        for name, value in {
            "sales": "1e6",
            "profit": "-5D",
            "region": "'Nowhere'",
        }.items()
    }
    baseline_df, refit_df = [
        selection.fit_holdout_forest(split._replace(rows=df)).transform(split.rows)
        for df in (split.rows, split.rows.withColumns(corrupted_columns))
    ]
    assert_rows_equal(baseline_df, to_tuples(refit_df), 0)


def test_constant_sales_produce_trees_without_splits(spark, hollow_dir):
    assert {
        row.prediction for row in modelling.random_forest(spark, hollow_dir).collect()
    } == {10}
    assert_rows_equal(
        modelling.feature_importance(spark, hollow_dir), [(1, "Order_Month", 0.0)]
    )


def test_model_selection_prefers_linear_model_on_tie(spark, hollow_dir):
    expected = [("Linear Regression", 9, 3, 0.0, 0.0, None)]
    assert_rows_equal(modelling.select_best_model(spark, hollow_dir), expected)


def test_grid_search_selects_lowest_rmse(spark, small_dir):
    results = modelling.forest_tuning(spark, small_dir).toPandas()
    mae_grid = results.pivot(index="max_depth", columns="tree_count", values="mae")
    assert (list(mae_grid.index), list(mae_grid.columns)) == ([4, 7, 10], [50, 150])
    assert (mae_grid.diff().dropna() < 0).all(axis=None)
    assert results.test_rows.nunique() == 1 and (results.mae <= results.rmse).all()
    assert results[results.is_best].rmse.tolist() == [results.rmse.min()]


def test_cross_validation_fits_on_training_folds_only(spark, small_dir):
    sales_df = inputs.labelled_rows(spark, small_dir)
    results_df = selection.cross_validate(sales_df, trees=10)
    rows = selection.assign_folds(selection.select_features(sales_df)).rows.toPandas()
    expected = []
    for fold in range(1, 6):
        train = rows[rows.fold != fold]
        test = rows[rows.fold == fold]
        predictions = brute_force.DenseLinearModel(train).predict(test)
        expected.append((fold, *brute_force.metrics(test.sales, predictions)))
    linear_metrics_df = results_df.where("model = 'Linear Regression'").drop(
        "model", "is_best"
    )
    assert_rows_equal(linear_metrics_df, expected, 1e-8)

    scores = results_df.toPandas()
    assert Counter(scores[scores.is_best].model) == {
        scores.groupby("model").rmse.mean().idxmin(): 5
    }
    assert scores.groupby("fold").test_rows.nunique().tolist() == [1] * 5


def test_cross_validated_accuracy(spark, medium_dir):
    fold_metrics = modelling.cross_validate_models(spark, medium_dir).toPandas()
    linear_r2, forest_r2 = fold_metrics.groupby("model").r2.mean()
    assert 0.7 < linear_r2 < 0.9 and 0.85 < forest_r2 < 0.99


@pytest.mark.parametrize(
    "job",
    [
        "random_forest",
        "feature_importance",
        "forest_tuning",
        "cross_validate_models",
        "select_best_model",
        "training_workflow",
    ],
)
def test_returns_empty_with_fewer_than_ten_rows(spark, tables, job):
    input_dir = tables(
        order_ledger=[make_ledger_row(sales=i + 1) for i in range(9)],
        raw_orders=[make_raw_order(sales=str(i + 1)) for i in range(9)],
        score_requests=[make_prediction_request(1)],
    )
    assert JOBS[job](spark, input_dir).collect() == []
