"""Ordinary least squares regression of sales.

A full one-hot encoding is collinear with the intercept. MLlib then falls back to an iterative
solver and stops at one of many equivalent solutions. To get a unique solution, Spark aggregates the
rows to means and covariances per segment (a region and category pair). Passes over the segments
regress each numeric column on the categorical levels. The residuals give a system of three
equations for the numeric features, and the minimum-norm solution is chosen among equivalent fits.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import SQUARE_SAFE_SCALE
from tillroll.models.cells import (
    CellTable,
    solve_conjugate_gradient,
    hold,
    get_level_indices,
)
from tillroll.models.features import (
    ALL_ROWS,
    COALITIONS,
    NUMERIC_FEATURES,
    TARGET_COLUMN,
    CATEGORICAL_FEATURES,
    FeatureEncoder,
    TrainingSets,
    fit_encoders,
    is_in_coalition,
    create_single_order_df,
)
from tillroll.operators.imputation import FillValues
from tillroll.runtime.execution import run_in_parallel

# On the correlation scale, eigenvalues below this threshold indicate exact linear dependence.
_DEPENDENCE_TOLERANCE = 1e-11
# A column with a coefficient of variation below this threshold is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-13
_SOLVER_TOLERANCE = 1e-15

_MEASURE_COLUMNS = (*NUMERIC_FEATURES, TARGET_COLUMN)
_LEVEL_EFFECT_COLUMNS = [f"_{name}" for name in CATEGORICAL_FEATURES]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one coefficient per encoder slot."""

    name: ClassVar[str] = "Linear Regression"

    encoder: FeatureEncoder
    intercept: float
    coefficients: list[float]
    train_rows: int

    def terms(self) -> list[tuple[str, float]]:
        names = [term for _, term in self.encoder.slots]
        return [("Intercept", self.intercept), *zip(names, self.coefficients)]

    def importances(self) -> dict[str, float]:
        """Return an empty dict, since unscaled coefficients do not measure feature importance."""
        return {}

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column. Nulls are imputed, and unseen levels contribute 0."""
        df, effects = self._with_effects(df)
        prediction = sum(effects.values(), F.lit(self.intercept))
        return df.withColumn(output_col, prediction).drop(*_LEVEL_EFFECT_COLUMNS)

    def transform_blends(self, df: DataFrame, baseline: FillValues) -> DataFrame:
        """Add `blends`: predictions for all `COALITIONS`, using `baseline` for excluded features."""
        baseline_df, effects = self._with_effects(
            create_single_order_df(df.sparkSession, baseline)
        )
        base_effects = dict(zip(effects, baseline_df.select(*effects.values()).first()))
        df, effects = self._with_effects(df)
        coalition_terms = (
            [
                effects[n] if is_in_coalition(n, c) else base_effects[n]
                for n in base_effects
            ]
            for c in COALITIONS
        )
        predictions = F.array(
            *[sum(terms, F.lit(self.intercept)) for terms in coalition_terms]
        )
        return df.withColumn("blends", predictions).drop(*_LEVEL_EFFECT_COLUMNS)

    def _with_effects(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` with level effect columns, and each feature's contribution to the prediction."""
        coefs_by_feature = defaultdict(list)
        for (name, _), coefficient in zip(self.encoder.slots, self.coefficients):
            coefs_by_feature[name].append(coefficient)
        effects = dict(zip(CATEGORICAL_FEATURES, map(F.col, _LEVEL_EFFECT_COLUMNS)))
        for name in self.encoder.number_inputs:
            effects[name] = self.encoder.filled(name) * coefs_by_feature[name][0]
        return self.encoder.with_levels(df, coefs_by_feature), effects

    def save(self, spark: SparkSession, model_dir: str) -> dict:
        """Return the model state for serialisation. No additional files are written."""
        return {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "train_rows": self.train_rows,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, encoder: FeatureEncoder, state: dict
    ) -> "LinearModel":
        return cls(encoder, **state)


class _Segments(NamedTuple):
    """Per-segment arrays: region and category slot indices, row counts, means and covariances."""

    slots: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


@dataclass(frozen=True)
class NormalEquations:
    """Per-segment sufficient statistics for fitting a model on one training set."""

    encoder: FeatureEncoder
    segments: pa.Table | DataFrame
    training_set: int

    @np.errstate(over="ignore", invalid="ignore")
    def solve(self, without: str | None = None) -> LinearModel:
        """Fit the model, optionally excluding the feature named by `without`."""
        # A categorical feature with no levels is treated as a single level with zero effect.
        levels = {
            n: [] if n == without else self.encoder.levels[n]
            for n in CATEGORICAL_FEATURES
        }
        numeric_cols = [name for name in self.encoder.number_inputs if name != without]
        to_arrays = partial(
            _to_segment_arrays,
            self.training_set,
            self.encoder.fills,
            levels,
            numeric_cols,
        )
        cells = CellTable(
            self.segments, [len(names) or 1 for names in levels.values()], to_arrays
        )

        slot_counts = cells.per_slot(lambda batch: batch.counts)
        row_count = slot_counts.sum() / len(CATEGORICAL_FEATURES)
        means = cells.total(lambda batch: batch.counts * batch.means) / row_count
        level_coefs, slopes = _solve_minimum_norm(cells, slot_counts, means, row_count)
        intercept = (
            means[-1]
            - means[:-1] @ slopes
            - slot_counts[:, 0] @ level_coefs / row_count
        )

        feature_coefs = [
            *np.split(level_coefs, cells.level_counts[:1]),
            *slopes[:, None],
        ]
        coef_iters = dict(
            zip([*CATEGORICAL_FEATURES, *numeric_cols], map(iter, feature_coefs))
        )
        coefficients = [
            (
                0.0
                if name == without
                else float(next(coef_iters[name]) / SQUARE_SAFE_SCALE)
            )
            for name, _ in self.encoder.slots
        ]
        intercept = float(intercept / SQUARE_SAFE_SCALE)
        return LinearModel(self.encoder, intercept, coefficients, int(row_count))


def fit_linear(train_df: DataFrame) -> LinearModel | None:
    """Regress sales on all features. Return None for empty input."""
    equations = build_normal_equations(train_df)
    return equations[0].solve() if equations else None


def build_normal_equations(
    df: DataFrame, sets: TrainingSets = ALL_ROWS
) -> dict[int, NormalEquations]:
    """Build the normal equations for each non-empty training set.

    Nulls are imputed after aggregation, so this pass can run in parallel with encoder fitting and
    be shared by training sets with different imputation values.
    """
    moments_df = sets.distribute(_compute_segment_moments(sets.tag(df)))
    encoders, segments = run_in_parallel(
        df.sparkSession, [partial(fit_encoders, df, sets), partial(hold, moments_df)]
    )
    return {
        set_id: NormalEquations(encoder, segments, set_id)
        for set_id, encoder in encoders.items()
    }


def _compute_segment_moments(df: DataFrame) -> DataFrame:
    null_flags = [F.expr(f"{name} IS NULL AS no_{name}") for name in NUMERIC_FEATURES]
    pairs = combinations_with_replacement(_MEASURE_COLUMNS, 2)
    scaled_df = df.withColumn(TARGET_COLUMN, F.col(TARGET_COLUMN) * SQUARE_SAFE_SCALE)
    return scaled_df.groupBy("part", *CATEGORICAL_FEATURES, *null_flags).agg(
        F.expr("count(*) AS row_count"),
        *[F.expr(f"avg({name}) AS {name}") for name in _MEASURE_COLUMNS],
        *[F.expr(f"coalesce(covar_pop({a}, {b}), 0) AS {a}_by_{b}") for a, b in pairs],
    )


def _to_segment_arrays(
    training_set: int,
    fills: FillValues,
    levels: dict[str, list[str]],
    numbers: list[str],
    table: pa.Table,
) -> _Segments:
    table = table.filter(pc.equal(table["training_set"], training_set))

    def impute(name: str) -> pa.ChunkedArray:
        return table[name].fill_null(fills.get(name))

    region_idx, category_idx = (
        get_level_indices(impute(name), levels[name]) for name in CATEGORICAL_FEATURES
    )
    measures = [*numbers, TARGET_COLUMN]
    covariances = np.empty((len(table), len(measures), len(measures)))
    for (i, a), (j, b) in combinations_with_replacement(enumerate(measures), 2):
        covariances[:, i, j] = covariances[:, j, i] = table[f"{a}_by_{b}"].to_numpy()
    return _Segments(
        np.array([region_idx, category_idx + (len(levels["region"]) or 1)]),
        table["row_count"].to_numpy().astype(float)[:, None],
        np.column_stack([impute(name).to_numpy() for name in measures]),
        covariances,
    )


def _solve_minimum_norm(
    cells: CellTable, slot_counts: np.ndarray, means: np.ndarray, row_count: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm coefficients for the categorical levels and the numeric features."""

    def sum_squared_deviations(batch: _Segments) -> np.ndarray:
        within_var = batch.covariances.diagonal(axis1=1, axis2=2)
        return batch.counts * (within_var + (batch.means - means) ** 2)

    centred_norms = np.sqrt(cells.total(sum_squared_deviations)[:-1])
    mean_norms = np.abs(means[:-1]) * np.sqrt(row_count)
    # A feature whose squares overflow can be dropped: its coefficient would be negligible anyway.
    active_idx = np.flatnonzero(
        (centred_norms > _CONSTANT_TOLERANCE * mean_norms) & np.isfinite(centred_norms)
    )
    effects, scatter = _regress_on_levels(
        cells, slot_counts, means, np.append(active_idx, len(centred_norms))
    )

    # Detect collinearity on the correlation scale, which is independent of units.
    scale = centred_norms[active_idx]
    eigvals, eigvecs = np.linalg.eigh(scatter[:-1, :-1] / np.outer(scale, scale))
    # A feature that varies little relative to its mean loses precision, which can mask collinearity.
    noise_floor = _CONSTANT_TOLERANCE * (mean_norms[active_idx] / scale) @ eigvecs**2
    rank_mask = eigvals > _DEPENDENCE_TOLERANCE + noise_floor
    eigvecs = eigvecs / scale[:, None]
    rhs = eigvecs[:, rank_mask].T @ scatter[:-1, -1]

    # Changing the slopes along an eigenvector offsets the level coefficients by the part they explain.
    directions = np.vstack([-effects[:, :-1] @ eigvecs, eigvecs])
    solution = np.append(effects[:, -1], np.zeros(len(active_idx)))
    solution += directions[:, rank_mask] @ (rhs / eigvals[rank_mask])
    null_basis, _ = np.linalg.qr(directions[:, ~rank_mask])
    solution -= null_basis @ (null_basis.T @ solution)

    slopes = np.zeros(len(centred_norms))
    slopes[active_idx] = solution[len(slot_counts) :]
    return solution[: len(slot_counts)], slopes


def _regress_on_levels(
    cells: CellTable,
    slot_counts: np.ndarray,
    means: np.ndarray,
    measure_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Regress each measure on the levels; return minimum-norm coefficients and residual scatter."""

    def centre_means(batch: _Segments) -> np.ndarray:
        return batch.means[:, measure_idx] - means[measure_idx]

    # Fix the most frequent level of each connected component at 0 to make the solution unique.
    components = _find_connected_components(cells)
    slots_by_count = np.argsort(-slot_counts[:, 0], kind="stable")
    free_mask = np.ones_like(slot_counts)
    free_mask[
        slots_by_count[np.unique(components[slots_by_count], return_index=True)[1]]
    ] = 0

    def matvec(vector: np.ndarray) -> np.ndarray:
        return free_mask * cells.per_slot(
            lambda batch: batch.counts * vector[batch.slots].sum(axis=0)
        )

    rhs = free_mask * cells.per_slot(lambda batch: batch.counts * centre_means(batch))
    effects = solve_conjugate_gradient(matvec, slot_counts, rhs, _SOLVER_TOLERANCE)

    def compute_residual_scatter(batch: _Segments) -> np.ndarray:
        residuals = centre_means(batch) - effects[batch.slots].sum(axis=0)
        within_cov = batch.covariances[:, measure_idx[:, None], measure_idx]
        second_moments = within_cov + residuals[:, :, None] * residuals[:, None, :]
        return batch.counts * second_moments.reshape(-1, len(measure_idx) ** 2)

    scatter = cells.total(compute_residual_scatter).reshape(len(measure_idx), -1)
    return (
        _remove_null_space_shifts(effects, components, cells.level_counts[0]),
        scatter,
    )


def _find_connected_components(cells: CellTable) -> np.ndarray:
    """Label each slot with the smallest slot index in its component, treating segments as edges."""
    labels = np.arange(sum(cells.level_counts))
    while True:
        min_labels = cells.per_slot(
            lambda batch: labels[batch.slots].min(axis=0)[:, None] * 1.0, "min"
        )
        if (min_labels[:, 0] == labels).all():
            return labels
        np.minimum.at(labels, labels.copy(), min_labels[:, 0].astype(labels.dtype))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _remove_null_space_shifts(
    effects: np.ndarray, components: np.ndarray, n_regions: int
) -> np.ndarray:
    """Project out coefficient shifts that leave predictions unchanged.

    These shifts move a constant from a connected component's categories to its regions, or from
    the intercept to all regions.
    """
    signs = np.where(np.arange(len(components)) < n_regions, 1.0, -1.0)[:, None]

    def remove_component_shifts(columns: np.ndarray) -> np.ndarray:
        signed_sums = np.zeros_like(columns)
        np.add.at(signed_sums, components, signs * columns)
        return (
            columns
            - signs
            * signed_sums[components]
            / np.bincount(components)[components, None]
        )

    effects = remove_component_shifts(effects)
    intercept_shift = remove_component_shifts(signs + 1)
    return (
        effects
        - intercept_shift @ (intercept_shift.T @ effects) / (intercept_shift**2).sum()
    )
