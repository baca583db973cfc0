"""How many tasks a shuffle needs so that no task's memory grows with the data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Readings that one task holds, about.  Pivoting them takes up to two kilobytes each.
ROWS_PER_TASK = 200_000


def task_count(*tables: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """Tasks for the rows of all ``tables`` at about ``rows`` each, and at least one per core.

    Counting a stored table reads only its files' metadata.
    """
    total = sum(t.count() for t in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(total / rows))


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Shuffle rows by ``keys`` to so many tasks, or as many as the session has by default."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
