"""Bloom filter for pre-filtering rows against a large key set without shuffling them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_COLUMN = "_cell"
_WORD_COLUMNS = [f"_word_{i}" for i in range(4)]
_KEYS_PER_BUCKET = 32
_MAX_BUCKETS = 1 << 19


class KeyBloomFilter:
    """A broadcast Bloom filter over ``keys``, sized for ``expected_count`` keys and capped at 16 MB of bits.

    Each key sets one bit in every word of a single bucket. Beyond a few tens of millions of keys the filter
    saturates and its false positive rate rises, but it never produces false negatives.
    """

    def __init__(self, keys: DataFrame, expected_count: int):
        key_hash = F.xxhash64(*keys.columns)
        one = F.lit(1).cast("long")
        num_buckets = min(expected_count // _KEYS_PER_BUCKET + 1, _MAX_BUCKETS)
        self._cell = F.pmod(
            F.shiftright(key_hash, 6 * len(_WORD_COLUMNS)), F.lit(num_buckets)
        )
        masks = {
            word: F.call_function(
                "shiftleft",
                one,
                F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int"),
            )
            for i, word in enumerate(_WORD_COLUMNS)
        }
        self._cells = keys.groupBy(self._cell.alias(_BUCKET_COLUMN)).agg(
            *(F.bit_or(masks[word]).alias(word) for word in _WORD_COLUMNS)
        )
        self._passes = reduce(
            and_,
            (
                F.coalesce(word, F.lit(0)).bitwiseAND(masks[word]) != 0
                for word in _WORD_COLUMNS
            ),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Key column types must match the filter's."""
        joined = df.withColumn(_BUCKET_COLUMN, self._cell).join(
            F.broadcast(self._cells), _BUCKET_COLUMN, "left"
        )
        return joined.filter(self._passes).select(df.columns), joined.filter(
            ~self._passes
        ).select(df.columns)
