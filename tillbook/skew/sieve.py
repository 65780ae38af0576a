"""Bloom filtering to drop a large table's non-matching rows before a join shuffles them.

Each lookup key sets a few bits in one 64-bit word. Only non-zero words are stored, and their count
is bounded, so the filter can be broadcast regardless of key count. A row whose bits are not all
set has no match. The remaining rows may be false positives, so an exact join must follow.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from tillbook.skew.joins import fits_broadcast

# Gives a false positive rate of about 1% with five million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``."""
    return split_by_bloom_filter(df, keys_df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and definite non-matches.

    Every row is in exactly one output. If ``df`` fits in a broadcast, all rows go to the first.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    key_hash = xxhash64(*keys)
    dtypes = dict(df.dtypes)
    word_index = key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    mask = _bit_mask(key_hash)
    bloom_df = broadcast(
        # Equal values have the same hash only if they have the same type.
        keys_df.select(*(col(key).try_cast(dtypes[key]).alias(key) for key in keys))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(bloom_df, might_match, "left_semi"), df.join(
        bloom_df, might_match, "left_anti"
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask from the high bits of its hash. The low bits select the word."""
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
