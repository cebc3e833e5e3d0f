"""Bloom filter join that avoids shuffling wide rows when few of them have a match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words. The false positive rate stays low up to about 15M keys.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def bloom_filter_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join on `key`. `lookup_df` is read three times, so it should be materialized.

    A blocked Bloom filter of its keys is broadcast, and only the rows that pass it are shuffled
    for the exact join. An undersized filter has more false positives but gives the same result.
    """
    n_words = min(lookup_df.count() // _KEYS_PER_WORD + 1, MAX_WORDS)
    word_idx = pmod(shiftright(xxhash64(key), 6 * _BITS_PER_KEY), lit(n_words))
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64({key}) >> {6 * k} & 63))"
        for k in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(bit_exprs))
    bloom_filter = lookup_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_idx).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = probed.filter(might_match).join(lookup_df.hint("shuffle_hash"), key, how)
    if how == "left":
        joined = joined.unionByName(
            probed.filter(~might_match), allowMissingColumns=True
        )
    return joined.drop("_word", "_bits")
