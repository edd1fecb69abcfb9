"""Solve for one coefficient per categorical level by iterating over pre-aggregated cells.

A cell, such as a (region, category) pair, has one level in each dimension. Levels are indexed
consecutively across dimensions, and these indices are called slots. Solvers are matrix-free: they
hold only model-sized vectors and aggregate cells per slot, never building a level-by-level matrix.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.operators.joins import estimate_size_bytes
from tillroll.runtime.execution import TooManyRowsError, create_small_dataframe, stage

# Collect up to this many cells to the driver to avoid a Spark job per pass. The sums are the same.
LOCAL_CELLS = 200_000
# Size limit for a model, which stores every level name and is broadcast to all executors.
MODEL_BYTES = 256 * 1024**2

_COMBINERS = {
    "sum": (np.add, 0.0),
    "min": (np.minimum, np.inf),
    "max": (np.maximum, -np.inf),
}


def collect_levels(levels: DataFrame) -> list[Row]:
    """Collect a table with one row per level, raising if its model is too large to broadcast."""
    rows = levels.limit(LOCAL_CELLS + 1).collect()
    if len(rows) <= LOCAL_CELLS:
        return rows
    if estimate_size_bytes(levels) > MODEL_BYTES:
        raise TooManyRowsError(
            f"the regions and categories take more than {MODEL_BYTES:,} bytes"
        )
    return levels.collect()


def with_level_value(
    rows: DataFrame, level: Column, values: Mapping[str, float], output: str
) -> DataFrame:
    """Add the model's value for each row's `level` with a broadcast join; unseen levels get 0."""
    lookup = create_small_dataframe(
        rows.sparkSession, values.items(), f"_level string, {output} double"
    )
    joined = rows.join(F.broadcast(lookup), level == F.col("_level"), "left").drop(
        "_level"
    )
    return joined.withColumn(output, F.coalesce(output, F.lit(0.0)))


def get_level_indices(values: pa.ChunkedArray, levels: Sequence[str]) -> np.ndarray:
    """Return the index of each value in `levels`, or all zeros if `levels` is empty."""
    indices = pc.index_in(values.cast(pa.string()), pa.array(levels, pa.string()))
    return indices.fill_null(0).to_numpy().astype(np.intp)


def hold(cells: DataFrame) -> pa.Table | DataFrame:
    """Materialise cells for repeated passes: on the driver if small, else in shared storage."""
    table = cells.limit(LOCAL_CELLS + 1).toArrow()
    return table if len(table) <= LOCAL_CELLS else stage(cells)


@dataclass(frozen=True)
class CellTable:
    """Materialised cells that can be aggregated per slot.

    `prepare` converts a batch of cells to arrays, including `slots` of shape (dimensions, cells).
    """

    cells: pa.Table | DataFrame
    level_counts: Sequence[int]
    prepare: Callable[[pa.Table], Any]

    def per_slot(
        self, terms: Callable[[Any], np.ndarray], how: str = "sum"
    ) -> np.ndarray:
        """Aggregate the per-cell rows returned by `terms` over the cells in each slot."""
        prepare, n_slots, (combine, identity) = (
            self.prepare,
            sum(self.level_counts),
            _COMBINERS[how],
        )

        def aggregate(table: pa.Table) -> np.ndarray:
            block = prepare(table)
            values = terms(block)
            aggregated = np.full((values.shape[1], n_slots), identity)
            for slots in block.slots:
                for acc, column in zip(aggregated, values.T):
                    combine.at(acc, slots, column)
            return aggregated.T

        if isinstance(self.cells, pa.Table):
            return aggregate(self.cells)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                flat = aggregate(pa.Table.from_batches(batch_list)).ravel()
                indices = np.flatnonzero(flat != identity)
                yield pa.record_batch([indices, flat[indices]], ["place", "value"])

        partials = self.cells.mapInArrow(
            aggregate_partition, "place long, value double"
        )
        indices, values = (
            partials.groupBy("place").agg({"value": how}).toArrow().columns
        )
        result = aggregate(self.cells.limit(0).toArrow())
        result.flat[indices.to_numpy()] = values.to_numpy()
        return result

    def total(self, terms: Callable[[Any], np.ndarray]) -> np.ndarray:
        """Sum `terms` over all cells."""
        return self.per_slot(terms)[: self.level_counts[0]].sum(axis=0)


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a positive definite system for each column of `rhs`, to a relative `tolerance`.

    Jacobi preconditioning with the matrix's `diagonal` balances large and small levels, so
    well-connected levels converge in about ten matrix-vector products regardless of their number.
    """

    def safe_divide(
        numerator: np.ndarray, denominator: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        return np.divide(
            numerator,
            denominator,
            out=np.zeros_like(numerator),
            where=mask & (denominator > 0),
        )

    scale = np.abs(rhs).max(axis=0, initial=np.finfo(float).tiny)
    solution = np.zeros_like(rhs)
    residual = rhs / scale
    direction = residual / diagonal
    error = (residual * direction).sum(axis=0)
    threshold = error * tolerance**2
    while (unconverged := error > threshold).any():
        product = matvec(direction)
        step = safe_divide(error, (direction * product).sum(axis=0), unconverged)
        solution += step * direction
        residual -= step * product
        prev_error = error
        error = np.where(step > 0, (residual**2 / diagonal).sum(axis=0), 0)
        direction = (
            residual / diagonal
            + safe_divide(error, prev_error, unconverged) * direction
        )
    return solution * scale
