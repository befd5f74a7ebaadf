"""Bloom filtering to isolate the few rows that need an expensive step, without shuffling the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words. One million keys give a false positive rate of about 3%.
SIEVE_WORDS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match a key in `lookup_df` and those that definitely do not.

    Each lookup key sets one bit in a broadcast bitmap of bounded size, so more keys only raise the false positive
    rate. Rows with equal keys stay together, and matching is null-safe. Key types must match on both sides. Each
    output reads `rows` and `lookup_df` independently, so both should be materialized.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_match).drop(*bloom_filter.columns), joined.where(
        ~might_match
    ).drop(*bloom_filter.columns)
