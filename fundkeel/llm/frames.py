"""DataFrame helpers: intermediate tables that survive executor loss, and a Bloom filter to avoid shuffling text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.sources.files import new_scratch_folder

# The Bloom filter has at most 2^20 64-bit words, which bounds its broadcast size regardless of the number of keys.
BLOOM_ADDRESS_BITS = 20


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a Parquet table below ``spark.checkpoint.dir``.

    Unlike a checkpoint, it is read column by column and its size is known when joins are planned.
    """
    path = new_scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the materialized ``keys_df`` and rows whose key definitely is not.

    Uses a single-hash Bloom filter and does not shuffle ``df``. The first result needs an exact join to remove false
    positives, which become increasingly common once there are tens of millions of keys.
    """

    def get_word_and_mask(frame: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(frame[key].cast("string"))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftrightunsigned(key_hash, 64 - BLOOM_ADDRESS_BITS), mask

    word_index, mask = get_word_and_mask(keys_df)
    bloom = keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word_index, mask = get_word_and_mask(df)
    might_match = (
        (bloom["word"] == word_index)
        & (bloom["bits"].bitwiseAND(mask) != 0)
        & df[key].isNotNull()
    )
    return df.join(F.broadcast(bloom), might_match, "left_semi"), df.join(
        F.broadcast(bloom), might_match, "left_anti"
    )
