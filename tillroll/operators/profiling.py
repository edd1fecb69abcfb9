"""Column profiling: null counts, inferred types, summary statistics and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import readable_date, parse_double
from tillroll.operators.imputation import value_counts
from tillroll.operators.quantiles import quantiles
from tillroll.runtime.execution import create_small_dataframe, stage
from tillroll.schemas import LABEL_COLUMNS, NUMBER_COLUMNS

CORRELATION_COLUMNS = ("sales", "profit", "quantity", "order_month", "order_year")
# Control and format characters, the grapheme joiner and the variation selectors.
_INVISIBLE_CHARS = r"\p{Cc}\p{Cf}\x{34F}\x{FE00}-\x{FE0F}\x{E0100}-\x{E01EF}"


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    count_exprs = [f"count_if(`{name}` IS NULL) AS `{name}`" for name in df.columns]
    return df.selectExpr(*count_exprs).unpivot([], None, "column_name", "null_count")


def schema_profile(df: DataFrame) -> DataFrame:
    """Count the null, non-null and parseable values of each text column and infer its type."""
    parsed_columns, profile_exprs = {}, []
    for column_no, name in enumerate(df.columns, start=1):
        parsed_columns[f"_number_{column_no}"] = parse_double(name)
        parsed_columns[f"_date_{column_no}"] = readable_date(name)
        profile_exprs.append(f"""struct({column_no} AS column_no,
                       count(`{name}`) AS non_null_count,
                       count(*) - count(`{name}`) AS null_count,
                       count(_number_{column_no}) AS number_count,
                       count(_date_{column_no}) AS date_count)""")
    counts = df.withColumns(parsed_columns).selectExpr(
        f"inline(array({', '.join(profile_exprs)}))"
    )
    profiles = counts.withColumn(
        "column_name", F.element_at(F.lit(df.columns), F.col("column_no"))
    )
    return profiles.selectExpr(
        "column_name",
        "column_no",
        """CASE non_null_count WHEN 0 THEN 'empty'
                               WHEN number_count THEN 'number'
                               WHEN date_count THEN 'date'
                               ELSE 'text' END AS apparent_type""",
        "non_null_count",
        "null_count",
        "number_count",
        "date_count",
    )


def spelling_variants(
    sales: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from their canonical spelling only in case, padding or Unicode form.

    Reports and models treat each spelling as a separate group, so each result row gives the row
    count and sales attributed to a variant instead of its `usual_spelling`. That is the most
    frequent spelling, with ties broken by the smallest value.
    """
    spellings = (
        sales.unpivot("sales", list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("double(nvl(sum(sales), 0)) AS total_sales"),
        )
    )
    # The collation ignores invisible characters, so compare their values and positions explicitly.
    match_key = f"""regexp_replace(trim(spelling), r'[{_INVISIBLE_CHARS}]', '\ufffd') COLLATE UNICODE_CI,
                    regexp_replace(spelling, r'[^{_INVISIBLE_CHARS}]', '')"""
    # Each window partition holds only one row per spelling of a label.
    canonical_expr = f"""first(spelling) OVER (PARTITION BY column_name, {match_key}
                                      ORDER BY row_count DESC, spelling) AS usual_spelling"""
    with_canonical = spellings.selectExpr(
        "column_name", "spelling", canonical_expr, "row_count", "total_sales"
    )
    return with_canonical.filter("spelling != usual_spelling")


def describe_numeric(
    df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS, copies: str = "1L"
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    The input is scanned once, with each row weighted by `copies`. All statistics are derived from
    the resulting value counts.
    """
    counts = stage(value_counts(df, number_columns=columns, copies=copies))
    quartiles = quantiles(counts, ["column_name"], [0, 0.25, 0.5, 0.75, 1])
    means = counts.groupBy("column_name").agg(
        F.expr("sum(value * weight) / sum(weight) AS mean_value")
    )
    # Safe to broadcast: `means` has one row per profiled column.
    moments = (
        counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name", "mean_value")
        .agg(
            F.expr(
                "IF(count(*) = 1, 0, sum(weight * pow(value - mean_value, 2))) AS squares"
            )
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(
        quartiles.join(moments, "column_name"), "column_name", "left"
    ).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean_value",
        "sqrt(try_divide(squares, value_count - 1)) AS std_value",
        *[
            f"quantiles[{index}] AS {name}"
            for index, name in enumerate(
                ["min_value", "p25", "p50", "p75", "max_value"]
            )
        ],
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair over pairwise-complete rows.

    The correlation is null if either column is constant. This is detected from the min and max,
    because floating-point error can give a constant column a slightly positive variance.
    """
    pairs = list(combinations_with_replacement(columns, 2))

    def build_offset_expr(side: str) -> str:
        overall_mean = f"sum(n * {side}.mean) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
        return f"{side}.mean - {overall_mean} AS {side}_offset"

    def build_norm_expr(side: str) -> str:
        return f"sqrt(sum(n * ({side}.variance + {side}_offset * {side}_offset)))"

    co_moment = "sum(n * (covariance + a_offset * b_offset))"
    pair_stats = (
        _pair_moments(df, columns, pairs)
        .selectExpr("*", build_offset_expr("a"), build_offset_expr("b"))
        .groupBy("pair")
        .agg(
            F.expr("sum(n) AS pair_rows"),
            F.expr(
                "min(a.low) < max(a.high) AND min(b.low) < max(b.high) AS both_vary"
            ),
            F.expr(
                f"try_divide({co_moment}, {build_norm_expr('a')} * {build_norm_expr('b')}) AS pearson"
            ),
        )
    )
    pair_ids = {
        pair: pair_id
        for pair_id, (a, b) in enumerate(pairs)
        for pair in [(a, b), (b, a)]
    }
    ordered_pairs = create_small_dataframe(
        df.sparkSession,
        [(*pair, pair_id) for pair, pair_id in pair_ids.items()],
        "col_a string, col_b string, pair int",
    )
    # Safe to broadcast: `pair_stats` has one row per column pair.
    return ordered_pairs.join(F.broadcast(pair_stats), "pair", "left").selectExpr(
        "col_a",
        "col_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        """CASE WHEN both_vary AND col_a = col_b THEN 1D
                WHEN both_vary AND abs(pearson) < 2 THEN greatest(-1D, least(1D, pearson))
           END AS correlation""",
    )


def _pair_moments(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the moments of each column pair (indexed by `pair`), grouped by null pattern.

    Within a null pattern, all pairs share the same column statistics, so each is computed once.
    """
    null_bitmask = " + ".join(
        f"IF({name} IS NULL, {2**index}L, 0)" for index, name in enumerate(columns)
    )
    column_stats = {
        name: f"""struct(avg({name}) AS mean, var_pop({name}) AS variance,
                         min({name}) AS low, max({name}) AS high)""" for name in columns
    }
    pair_exprs = [
        f"""struct({pair_id} AS pair, count(*) AS n, {column_stats[a]} AS a, {column_stats[b]} AS b,
                   {f"var_pop({a})" if a == b else f"covar_pop({a}, {b})"} AS covariance)"""
        for pair_id, (a, b) in enumerate(pairs)
    ]
    return (
        df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
        .groupBy(F.expr(null_bitmask))
        .agg(F.expr(f"array({', '.join(pair_exprs)}) AS entries"))
        .selectExpr("inline(entries)")
        .filter("a.mean IS NOT NULL AND b.mean IS NOT NULL")
    )
