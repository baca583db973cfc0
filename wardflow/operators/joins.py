"""Join helpers: size-checked broadcasts and dictionary lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Registry tables (item dictionaries, variable registries, code maps) are
# broadcast when they hold at most this many rows; larger ones are joined
# with a shuffle.
REGISTRY_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = REGISTRY_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  Beyond the bound the
    frame is returned unhinted, so the planner picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup(df: DataFrame, key: Column | str, table: DataFrame, table_key: str,
           value_cols: list[str], default: dict | None = None) -> DataFrame:
    """Left-join a dictionary ``table`` on ``key`` and add ``value_cols``.

    ``table`` must be unique on ``table_key``.  A miss gives NULL, or the
    value in ``default`` for that column.
    """
    default = default or {}
    key_col = F.col(key) if isinstance(key, str) else key
    tab = table.select(F.col(table_key).alias("__lookup_key"), *value_cols)
    out = df.join(bounded_broadcast(tab), key_col == F.col("__lookup_key"), "left").drop("__lookup_key")
    for c, v in default.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def last_by_position(df: DataFrame, key: str, value_cols: list[str], pos: str = "pos") -> DataFrame:
    """One row per ``key``: the values of its row with the largest ``pos``."""
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(packed, F.col(pos)).alias("__v"))
        .select(key, *[F.col(f"__v.{c}").alias(c) for c in value_cols])
    )
