"""Random folds and holdouts of exact size that depend only on the rows and a seed.

`randomSplit` gives neither: its sizes are approximate and its choice changes with the file layout.
Here each row draws a hash of its own content, and the folds are cut at exact ranks of the draws.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.buckets import row_hash
from tillroll.runtime.execution import stage

SEED = 42
FOLDS = 5

# One task writes out at most this many copies of one row.
COPIES_PER_TASK = 100_000
# Rows are counted in this many buckets of their hash, where a huge set of copies stands out.
_ROW_BUCKETS = 4_096
# The draws are counted by these leading bits in turn, until a cut falls between two counts.
_PREFIX_BITS = (10, 22, 34, 46, 55, 64)


class Split(NamedTuple):
    """Stored rows with a `fold` or `is_test` column, and their number."""

    rows: DataFrame
    row_count: int


def assign_folds(
    rows: DataFrame, folds: int = FOLDS, seed: int = SEED, without: Sequence[str] = ()
) -> Split:
    """Add `fold`, from 1. Sizes differ by at most one row, and the larger folds come first.

    The columns in `without` have their say in a row's fold, but are not stored. `rows` is read
    more than once, so it should be a table or a thin view of one.
    """
    drawn = _stage_random_keys(rows, seed, without)
    histogram = _prefix_histogram(drawn, _PREFIX_BITS[0])
    row_count = sum(histogram.values())
    sizes = [(row_count + folds - fold) // folds for fold in range(1, folds)]
    cuts = _find_split_thresholds(
        drawn, histogram, [below for below in accumulate(sizes) if below < row_count]
    )
    fold = " + ".join(["1", *[f"int(draw >= {cut}L)" for cut in cuts]])
    return Split(drawn.selectExpr("* EXCEPT (draw)", f"{fold} AS fold"), row_count)


def train_test_split(
    rows: DataFrame, seed: int = SEED, without: Sequence[str] = ()
) -> Split:
    """Add `is_test`, which is true for exactly a fifth of the rows, rounded up."""
    folded, row_count = assign_folds(rows, FOLDS, seed, without)
    return Split(folded.selectExpr("* EXCEPT (fold)", "fold = 1 AS is_test"), row_count)


def _stage_random_keys(rows: DataFrame, seed: int, without: Sequence[str]) -> DataFrame:
    """Store the rows with a `draw`. Identical rows are numbered, so that each draws for itself.

    A window would send all copies of a row to one task. They are counted instead and written out
    again. Only if a set is too large for one task, a second pass deals its rest over the cluster.
    """
    counted = _count_duplicates(rows).selectExpr(
        "*", f"last_copy > {COPIES_PER_TASK} AS has_rest"
    )
    copies = (
        f"sequence(first_copy, least(last_copy, first_copy + {COPIES_PER_TASK - 1}))"
    )
    draw = row_hash([*rows.columns, "copy"], seed).alias("draw")

    def store(chunks: DataFrame) -> DataFrame:
        numbered = chunks.selectExpr("*", f"explode({copies}) AS copy")
        return stage(numbered.select(*rows.columns, draw, "has_rest").drop(*without))

    drawn = store(counted.selectExpr("*", "1L AS first_copy"))
    if drawn.filter("has_rest").count():
        starts = f"sequence({COPIES_PER_TASK + 1}L, last_copy, {COPIES_PER_TASK}L)"
        rest = counted.filter("has_rest").selectExpr(
            "*", f"explode({starts}) AS first_copy"
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        drawn = drawn.union(store(rest.repartition(cores)))
    return drawn.drop("has_rest")


def _count_duplicates(rows: DataFrame) -> DataFrame:
    """The different rows, each with the number of its `last_copy`.

    Most rows have no copy. Counting them before the shuffle saves nothing, and makes a task hold or
    spill all that it reads. So that is done only for crowded buckets, which would swamp one task.
    """
    key = F.xxhash64(*rows.columns)
    bucket = F.pmod(key, F.lit(_ROW_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    limit = sum(sizes.values()) / _ROW_BUCKETS + COPIES_PER_TASK
    crowded = [number for number, size in sizes.items() if size > limit]

    def count(some: DataFrame) -> DataFrame:
        # A task that runs out of memory sorts its groups, which is fast if their first keys differ.
        groups = some.groupBy(key.alias("_key"), *rows.columns)
        return groups.agg(F.expr("count(*) AS last_copy")).drop("_key")

    if not crowded:
        return count(rows.repartition(*rows.columns))
    others = rows.filter(~bucket.isin(crowded)).repartition(*rows.columns)
    return count(others).union(count(rows.filter(bucket.isin(crowded))))


def _prefix_histogram(drawn: DataFrame, bits: int) -> dict[int, int]:
    return dict(drawn.groupBy(F.shiftright("draw", 64 - bits)).count().collect())


def _find_split_thresholds(
    drawn: DataFrame, histogram: dict[int, int], rows_below: Sequence[int]
) -> list[int]:
    """For each number of rows, a value that has exactly so many draws below it."""
    cuts = []
    searches = [(range(-(2**63), 2**63), below) for below in rows_below]
    for bits in _PREFIX_BITS:
        if bits > _PREFIX_BITS[0] and searches:
            inside = " OR ".join(
                f"draw BETWEEN {span[0]}L AND {span[-1]}L" for span, _ in searches
            )
            histogram = _prefix_histogram(drawn.filter(inside), bits)
        width, narrowed = 2 ** (64 - bits), []
        for span, below in searches:
            prefixes = sorted(prefix for prefix in histogram if prefix * width in span)
            ahead = list(
                accumulate((histogram[prefix] for prefix in prefixes), initial=0)
            )
            place = bisect_right(ahead, below) - 1
            start = prefixes[place] * width
            if ahead[place] == below or width == 1:
                cuts.append(start)
            else:
                narrowed.append((range(start, start + width), below - ahead[place]))
        searches = narrowed
    return sorted(cuts)
