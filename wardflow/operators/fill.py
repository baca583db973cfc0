"""Filling gaps within a stay, in time order.

``block`` cuts a stay's time into stretches that are filled by tasks of their
own.  Each stretch starts with a row of what the stretches before it leave
open, taken from a table of one row per stretch.  Without it, a stay is filled
by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.operators.tasks import deal


def _carry(df: DataFrame, cols: list[str], key: str, order: str, block: Column | None, tasks: int | None, backwards: bool,
           ties: tuple[str, ...] = ()) -> DataFrame:
    """Each column's last non-NULL value so far, by ``order`` or against it; rows at one time are ordered by ``ties``."""
    def sorted_by(c: str) -> Column:
        return F.col(c).desc() if backwards else F.col(c).asc()

    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_order = [sorted_by(order), *ties]
    if block is None:
        w = Window.partitionBy(key).orderBy(*in_order).rowsBetween(*so_far)
        return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})
    rows = df.withColumn("__block", block)
    latest = F.min_by if backwards else F.max_by
    # Values without a time count only where no other value of the block has one.
    ends = rows.groupBy(key, "__block").agg(*[
        F.coalesce(latest(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), F.col(order))), F.first(f"`{c}`", ignorenulls=True)).alias(c)
        for c in cols])
    earlier = Window.partitionBy(key).orderBy(sorted_by("__block")).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "__block", F.lit(False).alias("__given"), *[F.last(f"`{c}`", ignorenulls=True).over(earlier).alias(c) for c in cols])
    both = rows.withColumn("__given", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    stretch = Window.partitionBy(key, "__block").orderBy("__given", *in_order).rowsBetween(*so_far)
    filled = (deal(both, tasks, key, "__block") if tasks else both).withColumns({c: F.last(f"`{c}`", ignorenulls=True).over(stretch) for c in cols})
    return filled.where("__given").select(*[F.col(f"`{c}`") for c in df.columns])


def forward_fill(df: DataFrame, cols: list[str], key: str = "patient", order: str = "time",
                 block: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Carry each key's last non-NULL value forward, without limit.

    Leading NULLs stay NULL and values never cross keys.  All columns share
    one window, so the rows are sorted once.  Blocks are dealt to ``tasks``
    tasks, if given.
    """
    return _carry(df, cols, key, order, block, tasks, backwards=False)


def backward_fill(df: DataFrame, cols: list[str], key: str = "patient", order: str = "time",
                  block: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Fill each NULL from the next non-NULL value of the same key."""
    return _carry(df, cols, key, order, block, tasks, backwards=True)


def as_of(points: DataFrame, readings: DataFrame, cols: list[str], block: int, key: str = "patient",
          time: str = "time", tasks: int | None = None) -> DataFrame:
    """Add to each row of ``points`` the latest reading of each column at or before its time.

    ``readings`` has one row per key and time and a column per variable.
    Each column of the result is a struct of the reading's ``time`` and
    ``value``, or NULL.  Points and readings are dealt to tasks by key and
    stretches of ``block`` time units, so a stay with very many readings
    spreads over many tasks, ``tasks`` if given.  Repeated points each keep their row.
    """
    read = readings.select(key, time, F.lit(False).alias("__asked"), *[
        F.when(F.col(f"`{c}`").isNotNull(), F.struct(F.col(time).alias("time"), F.col(f"`{c}`").alias("value"))).alias(c) for c in cols])
    asked = points.select(key, time, F.lit(True).alias("__asked"), F.struct("*").alias("__point"))
    rows = read.unionByName(asked, allowMissingColumns=True)
    filled = _carry(rows, cols, key, time, F.floor(F.col(time) / F.lit(block)), tasks, backwards=False, ties=("__asked",))
    return filled.where("__asked").select("__point.*", *[f"`{c}`" for c in cols])
