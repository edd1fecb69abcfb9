"""Removing runs of lines that occurred before, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.documents import (
    DOC_KEY_COLUMNS,
    join_results,
    select_with_doc_key,
)
from tillroll.llm.support.grouping import with_group_summary
from tillroll.llm.support.staging import stage, staged

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Cut from `text` every line in a window of `window_lines` lines that also starts earlier.

    Earlier means in an earlier document, or further up in the same one; the two may overlap.
    Windows are judged on the input, so lines that become neighbours through a cut stay. Lines end
    at LF and are compared exactly, by a 128-bit hash. A window of nothing but white space is
    layout and never counts as a repeat. Adds `n_lines`, before the cut, and `n_removed_lines`.

    Every row stays, even if no line does. A null text stays null; it has no lines, like an empty
    one. A text with fewer lines than a window is unchanged. Repeated rows are one document and do
    not cut each other. The package's rules cover null ids and other columns.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with staged(_hash_line_windows(docs, window_lines)) as windows:
        cuts = stage(
            _find_duplicate_windows(windows)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set("line")).alias("starts"))
            .select(
                *DOC_KEY_COLUMNS,
                _flag_covered_lines(F.col("starts"), window_lines).alias(
                    "n_removed_lines"
                )
            )
        )

    # Until it is counted below, this column holds a flag for each line up to the last one cut.
    covered = F.col("n_removed_lines")
    remaining = F.zip_with(
        _split_lines(), covered, lambda line, cut: F.when(cut, None).otherwise(line)
    )
    text = F.when(covered.isNull(), F.col("text")).otherwise(
        F.array_join(remaining, "\n")
    )
    n_lines = F.when(F.octet_length("text") > 0, F.size(_split_lines())).otherwise(0)
    n_removed = F.coalesce(F.array_size(F.array_remove(covered, False)), F.lit(0))
    return join_results(docs, cuts).withColumns(
        {
            "text": text,
            "n_lines": n_lines.cast("long"),
            "n_removed_lines": n_removed.cast("long"),
        }
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """One narrow row for each window: its document, its first line and two hashes."""
    n_windows = F.greatest(F.size("lines") - (window_lines - 1), F.lit(0))
    shifted = [F.slice("lines", first + 1, n_windows) for first in range(window_lines)]
    windows = select_with_doc_key(docs, _split_lines().alias("lines")).select(
        *DOC_KEY_COLUMNS, F.posexplode(F.arrays_zip(*shifted)).alias("line", "window")
    )
    content = F.concat_ws(
        "\n", *[F.col("window")[str(line)] for line in range(window_lines)]
    )
    return windows.filter(content.rlike(r"\S")).select(
        *DOC_KEY_COLUMNS,
        "line",
        F.xxhash64(content).alias("high"),
        F.xxhash64(F.lit(1), content).alias("low")
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    place = [*DOC_KEY_COLUMNS, "line"]
    summary = [
        F.min(F.struct(*place)).alias("first"),
        F.count("*").alias("occurrences"),
    ]
    repeated = with_group_summary(
        windows, ["high", "low"], summary, place, "occurrences > 1"
    )
    return repeated.filter(F.struct(*place) != F.col("first"))


def _flag_covered_lines(starts: Column, window_lines: int) -> Column:
    """Merge overlapping windows, given their sorted first lines, into one flag per line."""

    def new_flags(start: Column, previous: Column) -> Column:
        step = start - previous
        skipped = F.array_repeat(F.lit(False), step - window_lines)
        return F.concat(
            skipped, F.array_repeat(F.lit(True), F.least(step, F.lit(window_lines)))
        )

    previous = F.slice(F.array_prepend(starts, -window_lines), 1, F.size(starts))
    return F.flatten(F.zip_with(starts, previous, new_flags))
