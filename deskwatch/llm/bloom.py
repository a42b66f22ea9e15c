"""Joins prefiltered by a blocked Bloom filter, implemented with DataFrame functions only.

Each key sets one bit in each of the eight words of a 512-bit block, so a membership test is a
single lookup. See Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.functions.amounts import is_true
from deskwatch.llm.documents import KEY_ROW_BYTES, unique_column_name
from deskwatch.operators.skew import MAX_BROADCAST_BYTES, salted_join
from deskwatch.scratch import materialize

_WORDS_PER_BLOCK = 8
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilterSize:
    """Bloom filter sizing. At 12 bits per key, the false positive rate is about 0.5%."""

    bits_per_key: float = 12
    # The filter is broadcast, so cap it at 32 MB. Exceeding its capacity only sends more false
    # positives to the exact join.
    max_blocks: int = 1 << 19


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> list[Column]:
    """Return a key's bit mask for each word in its block. Each long shift uses six hash bits."""
    key_hash = F.xxhash64(F.xxhash64(key))
    shifts = (
        F.shiftrightunsigned(key_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts]


class BloomLookup:
    """A materialized lookup table with a Bloom filter on its string or numeric ``key`` column.

    The table is broadcast if its size is at most ``broadcast_bytes``. Otherwise, rows that pass
    the filter are joined to it with a shuffled hash join, salting any skewed keys.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        size: BloomFilterSize = BloomFilterSize(),
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        string_cols = (name for name, dtype in lookup_df.dtypes if dtype == "string")
        row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + KEY_ROW_BYTES
        num_keys, total_bytes = lookup_df.agg(F.count("*"), F.sum(row_bytes)).first()
        required_blocks = ceil(num_keys * size.bits_per_key / _BITS_PER_BLOCK)
        self._table = lookup_df
        self._key = key
        self._is_small = (total_bytes or 0) <= broadcast_bytes
        self._blocks = max(1, min(required_blocks, size.max_blocks))
        words = F.array(*map(F.bit_or, _bit_masks(key))).alias("words")
        self._filter = materialize(
            lookup_df.groupBy(_block(key, self._blocks).alias("at")).agg(words)
        )

    def _sifted(self, df: DataFrame, passed: bool) -> DataFrame:
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        blocks_df = F.broadcast(self._filter.toDF(block_col, words_col))
        bit_checks = (
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(self._key))
        )
        might_contain = is_true(reduce(and_, bit_checks, F.col(self._key).isNotNull()))
        joined_df = df.join(
            blocks_df, _block(self._key, self._blocks) == F.col(block_col), "left"
        )
        return joined_df.filter(might_contain if passed else ~might_contain).drop(
            block_col, words_col
        )

    def _exact_join(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return df.join(F.broadcast(self._table), self._key, how)
        # Pack each row into a struct so its column names cannot collide with the salt column.
        packed_df = df.select(self._key, F.struct("*").alias("_row"))
        joined_df = salted_join(
            packed_df, self._table.hint("shuffle_hash"), self._key, how
        )
        return joined_df.select("_row.*", *self._table.drop(self._key).columns)

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives, without a shuffle."""
        return self._sifted(df, passed=True)

    def sure_misses(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded from ``possible_hits``, without a shuffle."""
        return self._sifted(df, passed=False)

    def hits(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` with the lookup table."""
        return self._exact_join(self.possible_hits(df), "inner")

    def annotate(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` with the lookup table. Rows rejected by the filter are not shuffled."""
        joined_df = self._exact_join(self.possible_hits(df), "left")
        null_cols = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self._table.drop(self._key).schema
        }
        return self.sure_misses(df).withColumns(null_cols).unionByName(joined_df)
