"""Fills and as-of lookups over stays that span many tasks, compared with plain loops."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wardflow.operators.fill import as_of, backward_fill, forward_fill
from wardflow.plans import  response
from wardflow.sources.tables import read_table

WIDE = "patient string, time long, a double, b double"


@pytest.fixture(scope="module")
def rows():
    """One long stay, short ones and one without a key, with gaps longer than a block."""
    draw = random.Random(4)
    out = [(p, t, draw.random() if draw.random() < 0.05 else None, 1.0 * t if t % 97 == 5 else None)
           for p, n in (("long", 3000), ("x", 30), ("y", 1), (None, 40)) for t in draw.sample(range(-n, n), n)]
    return out + [("late", 900, 1.0, None), ("late", 5, None, 2.0), ("late", 2000, None, None)]


@pytest.mark.parametrize("width", [None, 10, 700])
@pytest.mark.parametrize("backwards", [False, True])
def test_fills_match_a_plain_loop(spark, rows, width, backwards):
    df = spark.createDataFrame(rows, WIDE).repartition(5)
    block = None if width is None else F.floor(F.col("time") / width)
    got = (backward_fill if backwards else forward_fill)(df, ["a", "b"], block=block)
    last, expected = {}, []
    for p, t, a, b in sorted(rows, key=lambda r: r[1], reverse=backwards):
        old = last.get(p, (None, None))
        last[p] = (old[0] if a is None else a, old[1] if b is None else b)
        expected.append((p, t, *last[p]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_as_of_finds_the_latest_reading_of_each_variable(spark, rows):
    points = [(p, t, k) for k, (p, t) in enumerate([("long", t) for t in range(-3100, 3100, 171)] + [
        ("long", 5), ("long", 5), ("x", 10**6), ("y", -5), ("nobody", 3), (None, 7), ("late", 1999)])]
    got = as_of(spark.createDataFrame(points, "patient string, time long, a long"), spark.createDataFrame(rows, WIDE), ["b"], 50)
    assert got.columns == ["patient", "time", "a", "b"]

    def latest(p, t):
        found = [(r[1], r[3]) for r in rows if r[0] == p and r[1] <= t and r[3] is not None]
        return max(found) if found else None
    assert {r.a: r.b and tuple(r.b) for r in got.collect()} == {k: latest(p, t) for p, t, k in points}


def test_last_readings_before_and_during_an_exposure(spark):
    minute = 60_000_000
    readings = spark.createDataFrame([("s-1", t * minute, "hr", v) for t, v in ((10, 70.0), (60, 79.0), (60, 81.0), (100, 90.0), (210, 95.0), (211, 99.0))],
                                     "patient string, time long, variable string, value double")
    given = [("s-1", "d", 60 * minute, 90 * minute), ("s-1", "d", 60 * minute, 90 * minute), ("s-1", None, 60 * minute, 90 * minute),
             ("s-1", "late", 300 * minute, 400 * minute), ("s-2", "d", 60 * minute, 90 * minute)]
    exposures = spark.createDataFrame(given, "patient string, variable string, start long, end long")
    got = response.drug_response(exposures, readings, ["hr", "other"]).collect()
    assert list(map(tuple, got)) == [("s", "d", "hr", 1, 1, 80.0, 95.0, 15.0)]


def test_only_the_latest_readings_before_each_stop_are_looked_up(spark):
    """Made-up readings every second of two days: one row remains per stop, and one for the rest of each day."""
    second, day = 1_000_000, 86_400
    readings = spark.range(2 * day).select(F.lit("s-1").alias("patient"), (F.col("id") * second).alias("time"),
                                           F.lit("hr").alias("variable"), F.col("id").cast("double").alias("value"))
    stops = spark.createDataFrame([("s-1", 60 * second), ("s-1", 90 * second + 1), ("s-2", 5)], "patient string, time long")
    got = response.readings_by_stop(readings, stops, ["hr"]).collect()
    assert sorted(map(tuple, got)) == [("s-1", 60 * second, 60.0), ("s-1", 90 * second + 1, 90.0),
                                       ("s-1", day * second - 1, day - 1.0), ("s-1", 2 * day * second - 1, 2 * day - 1.0)]
