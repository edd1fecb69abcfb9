"""Injection of data quality defects into orders at known rates, for testing the cleaning steps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import uniform_draw
from tillroll.operators.cleaning import FILLED_COLUMNS

# The fraction of values set to null in each imputable column, and the fraction of rows duplicated.
NULL_RATES = dict.fromkeys(FILLED_COLUMNS, 0.02)
DUPLICATE_RATE = 0.05


def inject_defects(
    orders: DataFrame,
    null_rates: Mapping[str, float] = NULL_RATES,
    duplicate_rate: float = DUPLICATE_RATE,
    seed: int = 0,
) -> DataFrame:
    """Inject nulls and duplicate rows, selected deterministically by a hash of `order_id`."""
    with_nulls_df = orders.withColumns(
        {
            name: F.when(
                uniform_draw("order_id", f"blank {name}", seed) >= rate, F.col(name)
            )
            for name, rate in null_rates.items()
        }
    )
    num_copies = F.when(
        uniform_draw("order_id", "repeat", seed) < duplicate_rate, 2
    ).otherwise(1)
    return with_nulls_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), num_copies))
    ).drop("_copy")
