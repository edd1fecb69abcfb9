"""Audit and reconciliation reports for the cleaning of the raw export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.buckets import sort_prefix
from tillroll.functions.money import ticks_to_rounded_amount, to_ticks
from tillroll.operators.cleaning import (
    DROP_REASONS,
    FILLED_COLUMNS,
    drop_missing,
    drop_reason,
    learn_order_fills,
)
from tillroll.operators.duplicates import (
    ROW_KEY,
    distinct_orders,
    select_typed_columns,
    with_row_key,
)
from tillroll.operators.imputation import fill_and_flag, fill_missing, learn_fill_values
from tillroll.runtime.execution import stage
from tillroll.schemas import LABEL_COLUMNS, NUMBER_COLUMNS, ORDER_COLUMNS

_PARSED_COLUMNS = ("order_date", *NUMBER_COLUMNS)


def trace_cleaning(orders: DataFrame) -> DataFrame:
    """Record the cleaning outcome of each distinct raw row.

    `written` holds the raw text and `copies` its occurrence count. Among raw rows with the same
    `ROW_KEY`, the first (`is_first`) represents the group and is either kept or assigned a drop
    `reason`. The `<column>_filled` flags mark imputed values.
    """
    raw_counts_df = orders.groupBy(*ORDER_COLUMNS).agg(F.expr("count(*) AS copies"))
    dedup_window = Window.partitionBy(sort_prefix(ROW_KEY), *ROW_KEY)
    row_number = F.row_number().over(dedup_window.orderBy(*NUMBER_COLUMNS))
    keyed_df = with_row_key(raw_counts_df).withColumn("is_first", row_number == 1)
    raw_text_exprs = [f"{name} AS {name}_text" for name in _PARSED_COLUMNS]
    typed_df = stage(
        select_typed_columns(keyed_df, "copies", "is_first", *raw_text_exprs)
    )

    fill_values = learn_order_fills(drop_missing(typed_df.filter("is_first")))
    raw_fields = [
        "order_id",
        *LABEL_COLUMNS,
        *[f"{name}_text AS {name}" for name in _PARSED_COLUMNS],
    ]
    with_raw_df = typed_df.selectExpr(
        "*", f"struct({', '.join(raw_fields)}) AS written"
    )
    return fill_and_flag(with_raw_df, fill_values, FILLED_COLUMNS).withColumn(
        "reason", drop_reason()
    )


def count_cleaning_outcomes(trace_df: DataFrame) -> DataFrame:
    """Count input rows, rows per outcome, and imputed values per column among retained rows."""
    is_retained = "is_first AND reason IS NULL"
    measures = {
        "input": "coalesce(sum(copies), 0)",
        "duplicate": "coalesce(sum(copies - int(is_first)), 0)",
        **{
            reason: f"count_if(is_first AND reason = '{reason}')"
            for reason in DROP_REASONS
        },
        "kept": f"count_if({is_retained})",
        **{
            f"filled_{name}": f"count_if({is_retained} AND {name}_filled)"
            for name in FILLED_COLUMNS
        },
    }
    totals_df = trace_df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in measures.items()]
    )
    return totals_df.unpivot([], None, "measure", "row_count")


def dropped_rows(trace_df: DataFrame) -> DataFrame:
    """Return the raw text of dropped rows, with the number of `copies` dropped per `reason`."""
    outcomes_df = trace_df.filter(
        "copies > 1 OR NOT is_first OR reason IS NOT NULL"
    ).selectExpr(
        *[f"written.{name}" for name in ORDER_COLUMNS],
        """stack(2, 'duplicate', copies - int(is_first),
                    reason, bigint(is_first)) AS (reason, copies)""",
    )
    return outcomes_df.filter("reason IS NOT NULL AND copies > 0")


def reconcile_dashboard(orders: DataFrame) -> DataFrame:
    """Reconcile dashboard sales with the clean table's sales by region.

    The dashboard requires a non-null profit but includes duplicates, undated rows and returns;
    cleaning does the opposite. Each difference is reported in its own column.
    """
    typed_df = stage(
        distinct_orders(orders).select(
            "order_date", "region", *NUMBER_COLUMNS, "copies"
        )
    )
    fill_values = learn_fill_values(drop_missing(typed_df), number_columns=["quantity"])
    classified_df = fill_missing(
        typed_df.filter("sales IS NOT NULL"), fill_values
    ).withColumns({"reason": drop_reason(), "ticks": to_ticks("sales")})
    row_weights = {
        "dashboard_sales": "IF(profit IS NULL, 0, copies)",
        "no_profit_sales": "IF(profit IS NULL, copies, 0)",
        "duplicate_sales": "copies - 1",
        "undated_sales": "IF(reason = 'no_date', 1, 0)",
        "not_positive_sales": "IF(reason != 'no_date', 1, 0)",
        "kept_sales": "IF(reason IS NULL, 1, 0)",
    }
    sum_exprs = [
        ticks_to_rounded_amount(f"sum(ticks * ({weight}))")
        for weight in row_weights.values()
    ]
    return classified_df.groupBy("region").agg(*sum_exprs).toDF("region", *row_weights)
