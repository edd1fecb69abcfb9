"""Measure monthly feature drift between prediction requests and the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import format_year_month, month_start
from tillroll.models.features import CATEGORICAL_FEATURES
from tillroll.operators.imputation import value_counts
from tillroll.operators.quantiles import order_statistics
from tillroll.runtime.execution import run_in_parallel, stage

NUMERIC_FIELDS = ("quantity", "profit")
NUM_BINS = 10


def compute_request_drift(training: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the total variation `distance` and `unseen_share` of requests per month and feature.

    Categorical features are compared by value, and numeric features are binned at the training
    deciles. A value is unseen if it is a category absent from training or a number outside the
    training range.
    """
    with_month = requests.withColumn("month", month_start("requested_at"))
    training_counts, request_counts = run_in_parallel(
        training.sparkSession,
        [
            lambda: stage(value_counts(training, CATEGORICAL_FEATURES, NUMERIC_FIELDS)),
            lambda: stage(
                value_counts(
                    with_month, CATEGORICAL_FEATURES, NUMERIC_FIELDS, ["month"]
                )
            ),
        ],
    )
    bin_edges = _compute_bin_edges(training_counts)
    training_bins = (
        _assign_bins(training_counts, bin_edges)
        .groupBy("column_name", "bin")
        .agg(F.expr("sum(weight) known"))
    )
    request_bins = (
        _assign_bins(request_counts, bin_edges)
        .groupBy("month", "column_name", "bin")
        .agg(
            F.expr("sum(weight) AS asked"),
            F.expr("sum(IF(out_of_range, weight, 0)) AS outside"),
        )
    )

    # Small enough to broadcast: one row per feature, and one per feature and calendar month.
    training_totals = training_counts.groupBy("column_name").agg(
        F.expr("sum(weight) AS training_count")
    )
    request_totals = request_counts.groupBy("month", "column_name").agg(
        F.expr("sum(weight) AS request_count")
    )
    # Both distributions sum to 1, so half the sum of absolute differences equals the sum of the
    # positive differences, and bins with no requests can be omitted.
    excess_sql = (
        "greatest(asked / request_count - coalesce(known, 0) / training_count, 0)"
    )
    unseen_sql = f"sum(IF(known IS NULL AND column_name IN {CATEGORICAL_FEATURES}, asked, outside))"
    return (
        request_bins.join(training_bins, ["column_name", "bin"], "left")
        .join(F.broadcast(training_totals), "column_name", "left")
        .join(F.broadcast(request_totals), ["month", "column_name"])
        .groupBy("month", "column_name", "request_count", "training_count")
        .agg(
            F.expr(f"sum({excess_sql}) AS distance"), F.expr(f"{unseen_sql} AS unseen")
        )
        .select(
            format_year_month("month").alias("request_month"),
            F.expr("column_name AS feature"),
            "request_count",
            F.expr("IF(training_count > 0, distance, NULL) AS distance"),
            F.expr(
                "IF(training_count > 0, unseen / request_count, NULL) AS unseen_share"
            ),
        )
    )


def _compute_bin_edges(counts: DataFrame) -> dict[str, list[float]]:
    """Return each numeric feature's minimum, deciles (without interpolation) and maximum."""
    rank_exprs = [
        f"greatest(1, ({decile} * total + {NUM_BINS - 1}) DIV {NUM_BINS})"
        for decile in range(NUM_BINS + 1)
    ]
    quantiles = order_statistics(
        counts.filter("value IS NOT NULL"), ["column_name"], rank_exprs
    )
    return {row.column_name: row.ranked for row in quantiles.collect()}


def _assign_bins(counts: DataFrame, bin_edges: dict[str, list[float]]) -> DataFrame:
    """Add `bin` and `out_of_range` to value counts, using each numeric feature's bin edges."""
    bin_exprs = ["text"]
    out_of_range_exprs = ["false"]
    for name, (min_value, *inner_edges, max_value) in bin_edges.items():
        bin_index_sql = " + ".join(f"int(value > {edge!r}D)" for edge in inner_edges)
        bin_exprs.append(f"IF(column_name = '{name}', string({bin_index_sql}), NULL)")
        out_of_range_exprs.append(
            f"column_name = '{name}' AND value NOT BETWEEN {min_value!r}D AND {max_value!r}D"
        )
    return counts.selectExpr(
        "*",
        f"coalesce({', '.join(bin_exprs)}, '') AS bin",
        f"{' OR '.join(out_of_range_exprs)} AS out_of_range",
    )
