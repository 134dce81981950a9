"""Bloom filter joins that avoid shuffling wide rows that have no match.

A key set too large to broadcast may still fit as a Bloom filter, which takes a few bits per key. Rows rejected
by the filter are guaranteed to have no match and skip the shuffle. Only the remaining rows go through the exact join.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.joins import get_broadcast_limit, fits_broadcast

# Below the minimum, most rows are false positives; above the maximum, the false positive rate barely improves.
MIN_BITS_PER_KEY, MAX_BITS_PER_KEY = 1, 16

# Each filter block is a Spark bitmap, which has this fixed size. All bits for a key fall in the same block.
_BLOCK_BITS = 32_768
_MAX_PROBES = 4


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, num_keys: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` on an integer key to a lookup with fixed-width columns and at most ``num_keys`` rows.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``, and the result matches a regular join. The lookup is
    broadcast if it fits the session's limit, or else its Bloom filter is; if neither fits, all rows are
    shuffled. An anti join through a Bloom filter scans ``df`` twice.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A join of the kind {how} can't be screened.")
    if fits_broadcast(df.sparkSession, num_keys * len(lookup.columns)):
        return df.join(F.broadcast(lookup), key, how)
    bloom_params = _size_bloom_filter(df.sparkSession, num_keys)
    if bloom_params is None:
        return df.join(lookup, key, how)

    probed = _probe_bloom_filter(df, lookup, key, *bloom_params)
    joined = probed.filter("passes").select("row.*").join(lookup, key, how)
    return (
        joined.unionByName(probed.filter("NOT passes").select("row.*"))
        if how == "left_anti"
        else joined
    )


def bloom_prefilter(
    df: DataFrame, lookup: DataFrame, num_keys: int, key: str
) -> DataFrame:
    """Return all rows whose integer key is in ``lookup``, plus possible false positives, without shuffling ``df``.

    Use this to reduce expensive work ahead of an exact join. The false positive rate grows with ``num_keys``
    relative to the broadcast limit, until no rows are filtered out.
    """
    if fits_broadcast(df.sparkSession, num_keys):
        return df.join(F.broadcast(lookup.select(key)), key, "left_semi")
    bloom_params = _size_bloom_filter(df.sparkSession, num_keys)
    return (
        df
        if bloom_params is None
        else _probe_bloom_filter(df, lookup, key, *bloom_params)
        .filter("passes")
        .select("row.*")
    )


def _size_bloom_filter(spark: SparkSession, num_keys: int) -> tuple[int, int] | None:
    """Return the number of blocks and of probes per key, or None if the filter would be too large to broadcast."""
    num_blocks = (
        min(8 * get_broadcast_limit(spark), MAX_BITS_PER_KEY * num_keys + _BLOCK_BITS)
        // _BLOCK_BITS
    )
    bits_per_key = num_blocks * _BLOCK_BITS / max(num_keys, 1)
    return (
        None
        if bits_per_key < MIN_BITS_PER_KEY
        else (num_blocks, min(round(bits_per_key * math.log(2)), _MAX_PROBES))
    )


def _probe_bloom_filter(
    df: DataFrame, lookup: DataFrame, key: str, num_blocks: int, num_probes: int
) -> DataFrame:
    """Build a Bloom filter from the lookup's keys and return each ``row`` of ``df`` with whether it ``passes``."""
    key_hash = F.when(
        F.col(key).isNotNull(), F.xxhash64(F.col(key).cast("bigint"))
    ).alias("fingerprint")
    block_id = F.pmod("fingerprint", F.lit(num_blocks))
    bit_positions = [
        F.pmod(F.hash("fingerprint", F.lit(probe)), F.lit(_BLOCK_BITS))
        for probe in range(num_probes)
    ]
    # Repartition by block first so that each task doesn't build its own full-size filter.
    bitmaps = (
        lookup.select(key_hash)
        .dropna()
        .withColumn("block", block_id)
        .repartition("block")
        .select("block", F.explode(F.array(*bit_positions)).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    might_contain = F.least(
        F.col("bitmap").isNotNull(), *map(_is_bit_set, bit_positions)
    )
    return (
        df.select(F.struct("*").alias("row"), key_hash)
        .withColumn("block", block_id)
        .join(F.broadcast(bitmaps), "block", "left")
        .select("row", might_contain.alias("passes"))
    )


def _is_bit_set(bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring("bitmap", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, bit % 8) == 1
