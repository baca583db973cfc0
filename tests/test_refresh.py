"""Incremental refresh of harmonized readings on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardflow.plans import harmonize, mimic4
from wardflow.streaming.refresh import MeasurementRefresh

CHART_SCHEMA = "stay_id long, charttime timestamp_ntz, itemid long, valuenum double"
T0 = dt.datetime(2031, 1, 1)


def _registry(spark):
    stays = spark.createDataFrame([(1, T0, 2.0), (2, T0 + dt.timedelta(days=4), 1.0)],
                                  "stay_id long, intime timestamp_ntz, los double")
    items = spark.createDataFrame([(10, "Heart Rate"), (11, "Not In Registry")], "itemid long, label string")
    variable_map = spark.createDataFrame([("heart_rate", "Heart Rate")], "blended string, source_label string")
    return stays, items, variable_map


def _hours(h):
    return T0 + dt.timedelta(hours=h)


def test_refresh_stream_equals_full_harmonization_and_survives_a_rerun(spark, tmp_path):
    stays, items, variable_map = _registry(spark)
    first = [(1, _hours(1), 10, 80.0), (1, _hours(1), 10, 80.0), (2, _hours(98), 10, 90.0),
             (1, _hours(2), 11, 5.0), (None, _hours(1), 10, 70.0)]
    # The second batch repeats a first-batch reading (removed across batches)
    # and holds one reading after its stay ended (dropped).
    second = [(1, _hours(3), 10, 85.0), (1, _hours(1), 10, 80.0), (2, _hours(200), 10, 95.0),
              (2, _hours(97), 10, float("nan"))]
    landing, store, checkpoint = (str(tmp_path / p) for p in ("landing", "store", "checkpoint"))
    job = MeasurementRefresh(spark, store, stays, items, variable_map)

    spark.createDataFrame(first, CHART_SCHEMA).write.mode("append").parquet(landing)
    job.run_stream("chart", landing, spark.createDataFrame([], CHART_SCHEMA).schema, checkpoint)
    spark.createDataFrame(second, CHART_SCHEMA).write.mode("append").parquet(landing)
    job.run_stream("chart", landing, spark.createDataFrame([], CHART_SCHEMA).schema, checkpoint)

    every = spark.createDataFrame(first + second, CHART_SCHEMA)
    full = harmonize.harmonize_measurements(mimic4.chart_events(every, stays, items, variable_map), variable_map)
    expected = sorted(tuple(r) for r in full.collect())
    assert sorted(tuple(r) for r in job.table().collect()) == expected
    assert len(expected) == 3

    # A stop after a batch wrote its rows but before the stream recorded it: the batch runs again.
    job.apply_batch("chart", 1, spark.createDataFrame(second, CHART_SCHEMA))
    assert sorted(tuple(r) for r in job.table().collect()) == expected


def test_refresh_replaces_only_touched_shards(spark, tmp_path):
    stays, items, variable_map = _registry(spark)
    job = MeasurementRefresh(spark, str(tmp_path / "store"), stays, items, variable_map)
    job.apply_batch("chart", 0, spark.createDataFrame([(1, _hours(1), 10, 80.0), (2, _hours(98), 10, 90.0)],
                                                      CHART_SCHEMA))
    shards = job.apply_batch("chart", 1, spark.createDataFrame([(1, _hours(2), 10, 81.0)], CHART_SCHEMA))
    assert len(shards) == 1
    got = job.table().where(F.col("patient") == "mimic4-2").count()
    assert got == 1


def test_batches_without_usable_rows_change_nothing(spark, tmp_path):
    stays, items, variable_map = _registry(spark)
    job = MeasurementRefresh(spark, str(tmp_path / "store"), stays, items, variable_map)
    assert job.apply_batch("chart", 0, spark.createDataFrame([], CHART_SCHEMA)) == [] and job.table().count() == 0
    job.apply_batch("chart", 1, spark.createDataFrame([(1, _hours(1), 10, 80.0)], CHART_SCHEMA))
    job.apply_batch("chart", 2, spark.createDataFrame([(None, _hours(1), 10, 80.0)], CHART_SCHEMA))
    assert job.table().count() == 1


def test_readings_of_a_stay_that_closes_later_are_kept(spark, tmp_path):
    stays, items, variable_map = _registry(spark)
    still_open = stays.withColumn("los", F.when(F.col("stay_id") == 1, None).otherwise(F.col("los")))
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([(1, _hours(1), 10, 80.0), (2, _hours(98), 10, 90.0)], CHART_SCHEMA)
    first = MeasurementRefresh(spark, store, still_open, items, variable_map)
    first.apply_batch("chart", 0, rows)
    assert [r.patient for r in first.table().collect()] == ["mimic4-2"]
    closed = MeasurementRefresh(spark, store, stays, items, variable_map)
    closed.apply_batch("chart", 1, spark.createDataFrame([], CHART_SCHEMA))
    assert sorted(r.patient for r in closed.table().collect()) == ["mimic4-1", "mimic4-2"]


def test_a_stop_before_the_commit_leaves_the_old_table(spark, tmp_path, monkeypatch):
    stays, items, variable_map = _registry(spark)
    job = MeasurementRefresh(spark, str(tmp_path / "store"), stays, items, variable_map)
    job.apply_batch("chart", 0, spark.createDataFrame([(1, _hours(1), 10, 80.0)], CHART_SCHEMA))
    new = spark.createDataFrame([(1, _hours(2), 10, 81.0)], CHART_SCHEMA)
    manifest = type(new).coalesce
    monkeypatch.setattr(type(new), "coalesce", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        job.apply_batch("chart", 1, new)
    assert job.table().count() == 1
    monkeypatch.setattr(type(new), "coalesce", manifest)
    job.apply_batch("chart", 1, new)
    assert job.table().count() == 2
