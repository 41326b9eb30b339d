"""Filter a large table by a key set of any size at scan time.

A semi-join avoids a shuffle only if its keys can be broadcast. A Bloom filter uses a few bytes per
key and has a fixed maximum size, so it can always be broadcast. This is a blocked Bloom filter,
which sets all of a key's bits in one 64-bit word (Putze, Sanders and Singler, 2007). Each word is a
row, so the build is an aggregation and the probe is a broadcast join, and both stay in codegen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from milepost.sources.scratch import materialize_to_parquet

# The false positive rate is about 1 in 2,000 until the filter reaches its maximum size at 4 million
# keys. It rises to 1 in 30 at 16 million; beyond 64 million, too few rows are pruned to be useful.
_KEYS_PER_WORD = 2
_MAX_WORDS = 2**21
_SATURATION_KEYS_PER_WORD = 32
# The low bits of a key's hash select the word. The six bits at each offset select one bit to set.
_BIT_SHIFTS = (32, 38, 44, 50)


class BloomKeyFilter:
    """A materialized set of distinct keys and a Bloom filter over them."""

    def __init__(self, keys: DataFrame, max_words: int = _MAX_WORDS):
        self.keys = materialize_to_parquet(keys.distinct())
        key_count = self.keys.count()
        self._words = min(key_count // _KEYS_PER_WORD + 1, max_words)
        self._is_full = key_count > self._words * _SATURATION_KEYS_PER_WORD

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle, keeping all matches (even null keys) and false positives."""
        if self._is_full:
            return df
        word_index, mask = self._place()
        words = self.keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        all_set = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return df.join(broadcast(words), all_set, "left_semi")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key. Only prefiltered rows are shuffled."""
        return self.narrow(df).join(self.keys, self.keys.columns, "left_semi")

    def _place(self) -> tuple[Column, Column]:
        # Cast to the key types, because equal numbers of different widths hash differently.
        casts = (f"try_cast({name} AS {dtype})" for name, dtype in self.keys.dtypes)
        hashed = f"xxhash64({', '.join(casts)})"
        bits = (
            f"shiftleft(1L, int(shiftright({hashed}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        return expr(f"({hashed} & {2**32 - 1}) % {self._words}"), expr(" | ".join(bits))
