"""Hourly tables with numbers and texts, and wide tables merged by stay and time."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from wardflow.operators.reshape import merge_wide
from wardflow.sources.tables import read_table

HOUR = 3_600_000_000


def test_merged_tables_keep_all_keys_and_prefer_the_left_value(spark):
    left = spark.createDataFrame([("a", 1, 1.0, None), ("a", 2, None, 5.0), (None, 1, 7.0, None)], "stay string, time long, x double, y double")
    right = spark.createDataFrame([("a", 1, 9.0, "p"), ("a", 2, 3.0, "q"), ("b", 1, 4.0, "r")], "stay string, time long, x double, z string")
    got = merge_wide(left, right, ["stay", "time"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("a", 1, 1.0, None, "p"), ("a", 2, 3.0, 5.0, "q"), (None, 1, 7.0, None, None), ("b", 1, 4.0, None, "r")], key=str)


def plain_hours(numbers, texts, methods):
    """The pooled hourly table by plain loops over all readings."""
    last, found = defaultdict(int), defaultdict(list)
    for p, t, _, _ in [*numbers, *texts]:
        if t >= 0:
            last[p] = max(last[p], (max(t // 1_000_000, 3601) - 1) // 3600)
    for p, t, v, x in [*numbers, *texts]:
        if t >= 0:
            found[p, min(t // HOUR, last[p]), v].append((t, x))
    out = {}
    for p in last:
        for h in range(1, last[p] + 1):
            out[p, h] = {v: (None if not (r := found.get((p, h, v))) else max(r)[1] if m == "last" else math.fsum(x for _, x in r) / len(r))
                         for v, m in methods.items()}
    return out
