"""Places in a global order, also when one key holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardflow.operators.ordering import in_order


def test_places_match_a_plain_sort(spark):
    rows = [(None if k % 13 == 0 else k % 3 // 2, (k * 7919) % 1000, k) for k in range(1000)]
    df = spark.createDataFrame(rows, "stay long, time long, n long").repartition(5)
    placed = in_order(spark, df, [F.col("stay").asc_nulls_first(), F.col("time").desc()], ["stay", "time", "n"]).collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, -r[1]))
    assert [tuple(r[:3]) for r in sorted(placed, key=lambda r: r.place)] == expected
    assert sorted(r.place for r in placed) == list(range(1, 1001))
    assert len({r.part for r in placed if r.stay == 0}) > 1


def test_an_empty_table_has_no_places(spark):
    assert in_order(spark, spark.createDataFrame([], "a long"), ["a"], ["a"]).count() == 0
