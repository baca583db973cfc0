"""Reshaping: long and wide readings, schema conforming, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def canonical_columns(df: DataFrame, id_col: str, time_col: str, var_col: str,
                      value_col: str) -> DataFrame:
    """Rename to the long layout ``patient, time, variable, value``."""
    return df.select(F.col(id_col).alias("patient"), F.col(time_col).alias("time"),
                     F.col(var_col).alias("variable"), F.col(value_col).alias("value"))


def wide_to_long(df: DataFrame, id_cols: list[str], value_cols: list[str] | None = None,
                 keep_nulls: bool = False) -> DataFrame:
    """Melt value columns into ``variable, value`` rows; NULL cells are dropped."""
    value_cols = value_cols or [c for c in df.columns if c not in id_cols]
    long = df.unpivot(id_cols, value_cols, "variable", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def long_to_wide(df: DataFrame, id_cols: list[str], names: list[str],
                 var_col: str = "variable", value_col: str = "value") -> DataFrame:
    """One row per ``id_cols`` and one column per name in ``names``.

    Values sharing keys and name are averaged.  Every name gets a column,
    even when it never occurs; giving the names avoids a discovery pass.
    """
    return df.groupBy(*id_cols).pivot(var_col, names).agg(F.avg(value_col))


def merge_wide(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """All rows of two wide tables, joined where their keys agree.

    Each table has one row per key.  A column that both have takes the left
    value, or where that is NULL the right one.  Tables that were aggregated
    by ``keys`` are already dealt out by them and aren't shuffled again.
    """
    both = [c for c in right.columns if c in left.columns and c not in keys]
    joined = left.join(right.withColumnsRenamed({c: f"__right_{c}" for c in both}), keys, "full")
    return joined.select(*keys, *[
        F.coalesce(F.col(f"`{c}`"), F.col(f"`__right_{c}`")).alias(c) if c in both else F.col(f"`{c}`")
        for c in dict.fromkeys([*left.columns, *right.columns]) if c not in keys])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast; absent ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_ragged(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, padding missing columns with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_sources(frames: dict[str, DataFrame], col: str = "source_dataset") -> DataFrame:
    """Stack per-source frames, tagging each row with its source name."""
    return union_ragged([df.withColumn(col, F.lit(name)) for name, df in frames.items()])
