"""Numbering rows in a global order, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.sources.sinks import materialize


def in_order(spark: SparkSession, df: DataFrame, order: list[Column | str], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``df`` with each row's ``place`` (1, 2, 3...) in the given order.

    Rows are dealt to tasks by ranges of ``order``, sorted there and written.
    The numbers before each task's rows come from one row count per task, so
    the largest group of equal keys may spread over any number of tasks.
    ``part`` names the task that sorted a row.  Rows equal in all of ``order``
    are numbered in any order.
    """
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    written = materialize(spark, ranged.select(*keep, F.spark_partition_id().alias("part"), in_part.alias("place")), "ordered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).alias("start"))
    return written.join(F.broadcast(starts), "part").select(*keep, "part", (F.col("start") + F.col("place")).alias("place"))
