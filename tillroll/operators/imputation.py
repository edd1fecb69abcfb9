"""Missing value imputation: the mode for text columns and the median for numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.quantiles import quantiles
from tillroll.runtime import storage
from tillroll.runtime.execution import cached, run_in_parallel
from tillroll.runtime.versions import VersionedFolder

# Maps column name to fill value. All-null columns have no entry, so they stay null.
FillValues = dict[str, str | float]

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 5_000
FILL_VALUES_FILE = "fill_values.json"


def value_counts(
    df: DataFrame,
    text_columns: Sequence[str] = (),
    number_columns: Sequence[str] = (),
    keys: Sequence[str] = (),
    copies: str = "1L",
) -> DataFrame:
    """Count each non-null value of several columns in one pass, weighting rows by `copies`.

    The result contains the keys, `column_name`, either `text` or `value`, and the count as `weight`.
    """
    stack_args = [f"'{name}', {name}, double(NULL)" for name in text_columns]
    stack_args += [f"'{name}', string(NULL), double({name})" for name in number_columns]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, value)"
    return (
        df.selectExpr(*keys, stack_expr, f"{copies} AS weight")
        .filter("text IS NOT NULL OR value IS NOT NULL")
        .groupBy(*keys, "column_name", "text", "value")
        .agg(F.expr("sum(weight) AS weight"))
    )


def learn_fill_values(
    df: DataFrame, text_columns: Sequence[str] = (), number_columns: Sequence[str] = ()
) -> FillValues:
    """Compute text column modes (smallest value on ties) and exact numeric column medians."""
    if not number_columns:
        return _compute_modes(value_counts(df, text_columns))
    with cached(value_counts(df, text_columns, number_columns)) as counts:
        if not text_columns:
            return _compute_medians(counts)
        modes, medians = run_in_parallel(
            df.sparkSession,
            [lambda: _compute_modes(counts), lambda: _compute_medians(counts)],
        )
    return modes | medians


def estimate_fill_values(
    df: DataFrame, text_columns: Sequence[str], number_columns: Sequence[str]
) -> FillValues:
    """Like `learn_fill_values`, but use a fixed-size sketch for medians to avoid a shuffle."""
    approx_medians = df.selectExpr(
        *[
            f"percentile_approx({name}, 0.5, {MEDIAN_ACCURACY}) AS {name}"
            for name in number_columns
        ]
    )
    modes, medians = run_in_parallel(
        df.sparkSession,
        [lambda: learn_fill_values(df, text_columns), approx_medians.first],
    )
    return modes | {
        name: value for name, value in medians.asDict().items() if value is not None
    }


def _compute_modes(counts: DataFrame) -> FillValues:
    mode = F.expr("min(struct(-weight, text)).text")
    return dict(
        counts.filter("text IS NOT NULL").groupBy("column_name").agg(mode).collect()
    )


def _compute_medians(counts: DataFrame) -> FillValues:
    medians = quantiles(counts.filter("value IS NOT NULL"), ["column_name"], [0.5])
    return {row.column_name: row.quantiles[0] for row in medians.collect()}


def fill_missing(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Replace nulls with fill values. Numeric columns become doubles, as medians can be fractional."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def fill_and_flag(
    df: DataFrame, fill_values: FillValues, columns_to_flag: Sequence[str]
) -> DataFrame:
    """Impute nulls and add a `<column>_filled` indicator for each of `columns_to_flag`."""
    flag_exprs = [
        f"{name} IS NULL AND {name in fill_values} AS {name}_filled"
        for name in columns_to_flag
    ]
    return fill_missing(df.selectExpr("*", *flag_exprs), fill_values)


def fill_and_count(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute nulls and add `filled_fields`, the number of imputed values in each row."""
    null_count_expr = " + ".join(
        ["0", *[f"int({name} IS NULL)" for name in fill_values]]
    )
    return fill_missing(
        df.selectExpr("*", f"{null_count_expr} AS filled_fields"), fill_values
    )


def save_fill_values(spark: SparkSession, fill_values: FillValues, folder: str) -> None:
    with VersionedFolder(spark, folder).publish() as version_path:
        storage.write_json(spark, f"{version_path}/{FILL_VALUES_FILE}", fill_values)


def load_fill_values(spark: SparkSession, folder: str) -> FillValues | None:
    """Load the latest fill values from `folder`, or return None if none have been saved."""
    version_path = VersionedFolder(spark, folder).current()
    return (
        storage.read_json(spark, f"{version_path}/{FILL_VALUES_FILE}")
        if version_path
        else None
    )
