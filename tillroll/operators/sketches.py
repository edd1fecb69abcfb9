"""Summaries from fixed-size, mergeable sketches, for tables too large to shuffle by value."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.periods import format_year_month, month_start
from tillroll.runtime.execution import stage
from tillroll.schemas import NUMBER_COLUMNS

# A quartile's relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14

HEAVY_HITTER_SHARE = 0.005
# A product's sales are underestimated by less than the overall sales divided by this number.
HEAVY_HITTER_COUNTERS = 2_000
_ROWS_PER_MERGE = 200_000


def approx_describe(
    sales: DataFrame, key: str = "product_name", columns: Sequence[str] = NUMBER_COLUMNS
) -> DataFrame:
    """Compute exact count, mean, min and max, and approximate quartiles, per group and column."""
    summary_exprs = [f"""struct('{name}' AS column_name,
                   count({name}) AS value_count,
                   try_divide(double(sum({name})), count({name})) AS mean_value,
                   double(min({name})) AS min_value,
                   percentile_approx(double({name}), array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY})
                       AS quartiles,
                   double(max({name})) AS max_value)""" for name in columns]
    return (
        sales.groupBy(key)
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr(key, "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (quartiles, max_value)",
            "quartiles[0] AS p25",
            "quartiles[1] AS p50",
            "quartiles[2] AS p75",
            "max_value",
        )
    )


def approx_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct order and product counts per month, per year and overall.

    Only monthly sketches are built from the rows; longer periods are unions of those sketches.
    """
    columns_by_metric = {
        "distinct_orders": "order_id",
        "distinct_products": "product_name",
    }
    # The sketch ignores empty strings, which must be counted here, so prefix every value.
    sketches = [
        F.expr(
            f"hll_sketch_agg(concat('.', {column}), {DISTINCT_REGISTER_BITS}) AS {name}"
        )
        for name, column in columns_by_metric.items()
    ]
    monthly_sketches = (
        sales.filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.expr("count(*) AS row_count"), *sketches)
    )
    periods = F.array(
        format_year_month("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *[
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in columns_by_metric
            ],
        )
    )


def approx_top_products(
    ledger: DataFrame,
    share: float = HEAVY_HITTER_SHARE,
    counters: int = HEAVY_HITTER_COUNTERS,
) -> DataFrame:
    """Return all products with at least `share` of sales, and none below `share - 1 / counters`.

    Each task reduces its partition to a weighted Misra-Gries summary, so the catalogue's long tail
    is never shuffled. Merging the summaries preserves the error bound (Agarwal et al., Mergeable
    Summaries, 2012).
    """
    if share * counters <= 1:
        raise ValueError(
            f"{counters} counters cannot tell a share of {share} from nothing"
        )
    product_sales = ledger.filter("product_name IS NOT NULL AND sales > 0").selectExpr(
        "product_name", "bigint(rint(double(sales) * 100)) AS cents"
    )
    summaries = product_sales.mapInArrow(
        lambda batches: _sketch_partition(batches, counters),
        "product_name string, cents bigint",
    )
    merged = stage(summaries.groupBy("product_name").agg(F.expr("sum(cents) AS cents")))
    total_cents = merged.selectExpr("sum(cents)").scalar()
    return (
        merged.withColumn("overall", total_cents)
        .filter(
            f"product_name IS NOT NULL AND cents >= overall * {share - 1 / counters}D"
        )
        .selectExpr(
            "product_name",
            "cents / 100 AS estimated_sales",
            "cents / overall AS estimated_share",
            "overall / 100 AS overall_sales",
        )
    )


def _sketch_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most `counters` products, plus a null-product row with the residual cents."""
    pending, pending_rows, total_cents = [], 0, 0
    for batch in batches:
        total_cents += pc.sum(batch["cents"], min_count=0).as_py()
        pending.append(batch)
        pending_rows += batch.num_rows
        if pending_rows >= _ROWS_PER_MERGE:
            pending = [_merge_heavy_hitters(pending, counters)]
            pending_rows = 0
    if pending:
        heavy_hitters = _merge_heavy_hitters(pending, counters)
        residual_cents = (
            total_cents - pc.sum(heavy_hitters["cents"], min_count=0).as_py()
        )
        yield heavy_hitters
        yield pa.record_batch([[None], [residual_cents]], schema=heavy_hitters.schema)


def _merge_heavy_hitters(
    batches: list[pa.RecordBatch], counters: int
) -> pa.RecordBatch:
    """Sum per product, subtract the (`counters` + 1)th largest sum if any, and keep positives."""
    table = pa.Table.from_batches(batches)
    sums = table.group_by("product_name", use_threads=False).aggregate(
        [("cents", "sum")]
    )
    cents = sums["cents_sum"].to_numpy()
    if len(cents) > counters:
        cents = cents - np.partition(cents, -counters - 1)[-counters - 1]
    names = sums["product_name"].filter(cents > 0).combine_chunks()
    return pa.record_batch([names, cents[cents > 0]], schema=table.schema)
