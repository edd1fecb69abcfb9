"""Decompose predictions into per-feature contributions, using a typical order as the baseline."""

from math import comb

from pyspark.sql import DataFrame

from tillroll.models.bundle import SalesModel
from tillroll.models.features import COALITIONS, FEATURE_COLUMNS
from tillroll.operators.imputation import FillValues

CONTRIBUTION_COLUMNS = [
    f"{name.removeprefix('order_')}_part" for name in FEATURE_COLUMNS
]
EXPLANATION_SCHEMA = "request_id bigint, model_name string, " + ", ".join(
    f"{name} double" for name in ("base_sales", *CONTRIBUTION_COLUMNS, "prediction")
)


def explain_requests(
    model: SalesModel, requests: DataFrame, baseline: FillValues
) -> DataFrame:
    """Compute the exact Shapley value of each feature, for valid requests with distinct ids.

    The method is model-agnostic: it scores all 32 feature coalitions of a request, filling absent
    features from `baseline`. Contributions sum to `prediction` minus `base_sales`, and a feature
    equal to its baseline value contributes exactly 0.
    """
    # Requests are small but expensive to score, so Spark would otherwise use too few partitions.
    n_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = requests.select("request_id", *FEATURE_COLUMNS).repartition(
        n_partitions, "request_id"
    )
    coalition_values = model.transform_blends(partitioned, baseline).selectExpr(
        "request_id",
        *[f"blends[{coalition}] AS value_{coalition}" for coalition in COALITIONS],
    )
    return coalition_values.selectExpr(
        "request_id",
        f"'{model.name}' AS model_name",
        "value_0 AS base_sales",
        *[
            f"{_shapley_value_sql(1 << bit)} AS {column}"
            for bit, column in enumerate(CONTRIBUTION_COLUMNS)
        ],
        f"value_{COALITIONS[-1]} AS prediction",
    )


def _shapley_value_sql(feature_mask: int) -> str:
    """Build SQL for one feature's marginal contribution, averaged over all feature orderings."""
    return " + ".join(
        f"(value_{coalition | feature_mask} - value_{coalition})"
        f" / {len(FEATURE_COLUMNS) * comb(len(FEATURE_COLUMNS) - 1, coalition.bit_count())}"
        for coalition in COALITIONS
        if not coalition & feature_mask
    )
