"""Feature definitions for the sales models, and the preprocessing fitted with each model."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.cells import collect_levels, with_level_value
from tillroll.operators.imputation import FillValues, value_counts
from tillroll.operators.quantiles import quantiles
from tillroll.runtime.execution import cached, run_in_parallel, create_small_dataframe

CATEGORICAL_FEATURES = ("region", "category")
NUMERIC_FEATURES = ("quantity", "profit", "order_month")
FEATURE_COLUMNS = CATEGORICAL_FEATURES + NUMERIC_FEATURES
TARGET_COLUMN = "sales"

# A coalition is a feature bitmask: set bits use the row's values, unset bits the baseline order's.
COALITIONS = range(2 ** len(FEATURE_COLUMNS))

# Feature names used in coefficients, importances and saved model bundles.
DISPLAY_NAMES = dict(
    zip(FEATURE_COLUMNS, ("Region", "Category", "Quantity", "Profit", "Order_Month"))
)


class TrainingSets(NamedTuple):
    """Overlapping training sets, such as folds or expanding yearly windows, that share data scans.

    Rows are aggregated by the SQL expression `part`. `members` is a SQL array expression over
    `part` that lists the IDs of the training sets containing that part.
    """

    part: str = "0"
    members: str = "array(0)"

    def tag(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self.part} AS part")

    def distribute(self, aggregated_df: DataFrame) -> DataFrame:
        return aggregated_df.selectExpr(
            f"explode({self.members}) AS training_set", "* EXCEPT (part)"
        )


ALL_ROWS = TrainingSets()


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing state: imputation values, categorical levels and interquartile ranges."""

    fills: FillValues = field(default_factory=dict)
    levels: dict[str, list[str]] = field(
        default_factory=lambda: {name: [] for name in CATEGORICAL_FEATURES}
    )
    quartile_ranges: dict[str, float] = field(default_factory=dict)

    @property
    def number_inputs(self) -> list[str]:
        """The active numeric features: the month, plus any with a non-null training value."""
        return [
            name
            for name in NUMERIC_FEATURES
            if name in self.fills or name == "order_month"
        ]

    @property
    def slots(self) -> list[tuple[str, str]]:
        """The feature name and display label for each position in the feature vector."""
        indicators = [
            (name, f"{DISPLAY_NAMES[name]}: {level}")
            for name in CATEGORICAL_FEATURES
            for level in self.levels[name]
        ]
        return indicators + [(name, DISPLAY_NAMES[name]) for name in self.number_inputs]

    def filled(self, name: str) -> Column:
        return F.coalesce(name, F.lit(self.fills.get(name)))

    def with_levels(
        self, rows: DataFrame, level_values: Mapping[str, Iterable[float]]
    ) -> DataFrame:
        """Add `_region` and `_category` by mapping each level to its entry in `level_values`.

        Unseen levels map to 0.
        """
        for name in CATEGORICAL_FEATURES:
            value_by_level = dict(zip(self.levels[name], level_values[name]))
            rows = with_level_value(rows, self.filled(name), value_by_level, f"_{name}")
        return rows

    def with_level_numbers(self, rows: DataFrame) -> DataFrame:
        """Map each known level to its 1-based index using `with_levels`."""
        return self.with_levels(
            rows, {name: count(1.0) for name in CATEGORICAL_FEATURES}
        )

    def indicators(self, name: str) -> Column:
        """Build a feature's one-hot array. Requires the columns added by `with_level_numbers`."""
        index_sql = f"int(_{name})"
        num_levels = len(self.levels[name])
        return F.expr(
            f"""concat(array_repeat(0D, {index_sql} - 1), array_repeat(1D, least({index_sql}, 1)),
                       array_repeat(0D, {num_levels} - {index_sql}))"""
        )

    def one_hot(self, rows: DataFrame) -> DataFrame:
        """Add `region_indicators` and `category_indicators`; unseen levels encode as all zeros."""
        indicator_cols = [
            self.indicators(name).alias(f"{name}_indicators")
            for name in CATEGORICAL_FEATURES
        ]
        return self.with_level_numbers(rows).select(*rows.columns, *indicator_cols)

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Add `features`, the unscaled feature vector in `slots` order."""
        numeric_array = F.array(*map(self.filled, self.number_inputs)).cast(
            "array<double>"
        )
        features = F.concat(
            *[f"{name}_indicators" for name in CATEGORICAL_FEATURES], numeric_array
        )
        return self.one_hot(rows).select(*rows.columns, features.alias("features"))


def select_features(sales_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols`, followed by the feature and target columns."""
    return sales_df.select(*leading_cols, *FEATURE_COLUMNS, TARGET_COLUMN)


def is_in_coalition(name: str, coalition: int) -> bool:
    return bool(coalition >> FEATURE_COLUMNS.index(name) & 1)


def create_single_order_df(spark: SparkSession, values: FillValues) -> DataFrame:
    """Create a single-row feature DataFrame, with nulls for features missing from `values`."""
    fields = [
        f"{name} {'string' if name in CATEGORICAL_FEATURES else 'double'}"
        for name in FEATURE_COLUMNS
    ]
    return create_small_dataframe(
        spark, [[values.get(name) for name in FEATURE_COLUMNS]], ", ".join(fields)
    )


def fit_encoder(rows: DataFrame) -> FeatureEncoder:
    """Fit an encoder on all rows. For empty input, the month is the only encoded feature."""
    return fit_encoders(rows, ALL_ROWS).get(0, FeatureEncoder())


def fit_encoders(rows: DataFrame, sets: TrainingSets) -> dict[int, FeatureEncoder]:
    """Fit an encoder for each non-empty training set in a single pass."""
    group_cols = ["training_set", "column_name"]
    part_counts_df = value_counts(
        sets.tag(rows), CATEGORICAL_FEATURES, NUMERIC_FEATURES, ["part"]
    )
    with cached(sets.distribute(part_counts_df)) as counts_df:
        level_counts_df = (
            counts_df.filter("text IS NOT NULL")
            .groupBy(*group_cols, "text")
            .sum("weight")
        )
        numeric_counts_df = counts_df.filter("value IS NOT NULL")
        level_rows, quartile_rows = run_in_parallel(
            rows.sparkSession,
            [
                lambda: collect_levels(level_counts_df),
                lambda: quantiles(
                    numeric_counts_df, group_cols, [0.25, 0.5, 0.75]
                ).collect(),
            ],
        )

    encoders: dict[int, FeatureEncoder] = defaultdict(FeatureEncoder)
    for set_id, name, level, _ in sorted(level_rows):
        encoders[set_id].levels[name].append(level)
    for set_id, name, level, _ in sorted(
        level_rows, key=lambda row: (-row[3], row.text)
    ):
        encoders[set_id].fills.setdefault(name, level)
    for set_id, name, _, (q1, median, q3) in quartile_rows:
        encoders[set_id].fills[name] = median
        encoders[set_id].quartile_ranges[name] = q3 - q1
    return dict(encoders)
