"""A blocked Bloom filter that is built and probed with built-in functions.

A key selects one block of eight 64-bit words and one bit in each, so a probe reads a single row.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.staging import stage

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 1024**2
_WORD_COLUMNS = [f"word{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """The blocks that have a bit set, out of `n_blocks`."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, column: str, max_bytes: int) -> "BlockedBloomFilter":
        """Build the filter of a stored table's `column`.

        It passes about one stranger in a thousand. It never exceeds `max_bytes`, so that it can
        always be broadcast: with too many keys it passes more strangers, but still every key.
        """
        size = min(keys.count() * BITS_PER_KEY // 8, max_bytes)
        n_blocks = max(size // _BLOCK_BYTES, 1)
        words = [F.bit_or(bit).alias(word) for word, bit in _bit_masks(column).items()]
        return cls(
            stage(keys.groupBy(_block_index(column, n_blocks)).agg(*words)), n_blocks
        )

    def probe(self, rows: DataFrame, column: str, result: str) -> DataFrame:
        """Add `result`, which is false only if `column` is null or certainly not a key."""
        all_set = reduce(
            and_,
            (
                F.col(word).bitwiseAND(bit) != 0
                for word, bit in _bit_masks(column).items()
            ),
        )
        possible = F.col(column).isNotNull() & F.coalesce(all_set, F.lit(False))
        located = rows.select("*", _block_index(column, self.n_blocks))
        probed = located.join(F.broadcast(self.blocks), "block", "left")
        return probed.select(*rows.columns, possible.alias(result))


def _block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks)).alias("block")


def _bit_masks(column: str) -> dict[str, Column]:
    return {
        word: F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * index}) & 63))"
        )
        for index, word in enumerate(_WORD_COLUMNS)
    }
