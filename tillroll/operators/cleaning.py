"""Transformations from the raw export to the clean sales table.

Step order affects the result. Deduplication runs first so that duplicates do not bias imputation.
Fill values are computed after dropping rows with a null date or sales, but before dropping returns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.coercion import date_features
from tillroll.operators.duplicates import distinct_orders
from tillroll.operators.imputation import (
    FillValues,
    estimate_fill_values,
    fill_and_flag,
    fill_missing,
    learn_fill_values,
)
from tillroll.runtime.execution import stage
from tillroll.schemas import DETAIL_COLUMNS, LABEL_COLUMNS, NUMBER_COLUMNS

REQUIRED_COLUMNS = ("order_date", "sales")
MEDIAN_FILLED_COLUMNS = ("profit", "quantity")
FILLED_COLUMNS = LABEL_COLUMNS + MEDIAN_FILLED_COLUMNS

# Drop conditions, evaluated after casting and imputation. The first match takes precedence.
DROP_REASONS = {
    "no_date": "order_date IS NULL",
    "no_sales": "sales IS NULL",
    "sales_not_positive": "sales <= 0",
    "quantity_not_positive": "quantity IS NULL OR quantity <= 0",
}


def drop_missing(
    df: DataFrame, required_columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def filter_positive(df: DataFrame) -> DataFrame:
    """Drop returns and empty orders. Sales with a negative profit are kept."""
    return df.filter("sales > 0 AND quantity > 0")


def drop_reason() -> Column:
    """Return the first matching reason in `DROP_REASONS`, or null for a valid row."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in DROP_REASONS.items()
    )
    return F.expr(f"CASE {cases} END")


def learn_order_fills(typed_df: DataFrame) -> FillValues:
    """Compute fill values for profit, quantity and any label columns present."""
    label_columns = [name for name in LABEL_COLUMNS if name in typed_df.columns]
    return learn_fill_values(typed_df, label_columns, MEDIAN_FILLED_COLUMNS)


def clean_sales(orders: DataFrame, details: bool = True) -> DataFrame:
    """Deduplicate, cast and impute orders, keeping dated rows with positive sales and quantity.

    The export is parsed and shuffled once. The result is a lightweight view of the staged data,
    so callers can scan it repeatedly. With `details=False` it has the same rows but omits the
    large `DETAIL_COLUMNS`, which charts and models do not use.
    """
    prepared_df = _prepare_orders(orders, () if details else DETAIL_COLUMNS)
    return filter_positive(fill_missing(prepared_df, learn_order_fills(prepared_df)))


def approx_clean_sales(orders: DataFrame) -> DataFrame:
    """Clean orders like `clean_sales`, but use approximate medians and flag imputed numbers."""
    prepared_df = _prepare_orders(orders)
    fill_values = estimate_fill_values(
        prepared_df, LABEL_COLUMNS, MEDIAN_FILLED_COLUMNS
    )
    return filter_positive(
        fill_and_flag(prepared_df, fill_values, MEDIAN_FILLED_COLUMNS)
    )


def _prepare_orders(
    orders: DataFrame, exclude_columns: Sequence[str] = ()
) -> DataFrame:
    return date_features(
        drop_missing(stage(distinct_orders(orders).drop("copies", *exclude_columns)))
    )


def filter_dated_sales(ledger: DataFrame) -> DataFrame:
    """Keep dated, positive sales and replace the booked period with that of `order_date`."""
    return date_features(ledger.filter("order_date IS NOT NULL AND sales > 0"))


def cast_numbers_to_double(ledger: DataFrame) -> DataFrame:
    """Cast the ledger's numeric columns to double to match the clean table's schema."""
    return ledger.withColumns(
        {name: F.expr(f"double({name})") for name in NUMBER_COLUMNS}
    )


def select_labelled_rows(ledger: DataFrame) -> DataFrame:
    """Select the ledger rows used for training, cast to the clean table's types."""
    return cast_numbers_to_double(filter_dated_sales(ledger))
