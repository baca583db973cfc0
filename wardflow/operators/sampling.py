"""Reproducible sampling and sharding of stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.keys import shard_of
from wardflow.operators.quantiles import running_count

_SIGN_MASK = 0x7FFFFFFFFFFFFFFF


def uniform_of(key, seed: int):
    """A number in [0, 1) from a key and a seed, the same on every run."""
    h = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit(_SIGN_MASK))
    return h.cast("double") / F.lit(float(2**63))


def stratified_sample(df: DataFrame, n: int, seed: int, group: str = "source_dataset",
                      key: str = "patient") -> DataFrame:
    """Rows of exactly ``min(n, keys in the group)`` keys per group.

    Each key gets a seeded pseudo-random number; the ``n`` smallest per group
    are kept.  Ranks come from a distributed running count over
    range-partitioned keys, so a large group never sits in one task.
    """
    keys = df.select(group, key).distinct().withColumn("__u", uniform_of(F.col(key), seed))
    ranked = running_count(keys, [group], ["__u", key])
    chosen = ranked.where(F.col("cum_end") <= n).select(group, key)
    return df.join(chosen, [group, key], "left_semi").select(*df.columns)


def shard_stays(stays: DataFrame, n_shards: int = 64, key: str = "stay_id") -> DataFrame:
    """Each stay's stable shard number in ``0..n_shards-1``."""
    return stays.select(key, shard_of(F.col(key), n_shards).alias("shard"))
