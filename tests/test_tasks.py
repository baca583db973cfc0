"""Shuffles of readings have more tasks for more rows, so no task's memory grows with the data."""

import pytest
from pyspark.sql import functions as F

from wardflow.operators import tasks
from wardflow.operators.fill import forward_fill
from wardflow.plans import harmonize, panel, severity


def most_tasks(df):
    """Tasks that hold rows of ``df``."""
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


@pytest.fixture
def readings(spark):
    """Made-up readings: 40 stays with one every ten minutes of two days."""
    return spark.range(40 * 288).select(
        (F.col("id") % 40).alias("stay_id"), (F.floor(F.col("id") / 40) * 600_000_000).alias("time"),
        F.lit("Heart Rate").alias("variable"), F.col("id").cast("double").alias("value"))


@pytest.fixture
def registry(spark):
    return spark.createDataFrame([("Heart Rate", "heart_rate", "mean")], "source_label string, blended string, agg_method string")


def test_task_count_grows_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tasks.task_count(spark.range(10), rows=5) == cores
    assert tasks.task_count(spark.range(1000), spark.range(501), rows=10) == max(cores, 151)


def test_harmonized_readings_use_the_given_tasks(readings, registry):
    assert most_tasks(harmonize.harmonize_measurements(readings, registry, tasks=50)) == 50


def test_cleaned_panel_uses_the_given_tasks(spark):
    hours = spark.range(4000).select((F.col("id") % 400).cast("string").alias("patient"), F.floor(F.col("id") / 400).alias("time"),
                                     F.col("id").cast("double").alias("heart_rate"))
    cleaned, _ = panel.clean_panel(hours, ["heart_rate"], tasks=50)
    assert cleaned.count() == 4000
    assert most_tasks(cleaned) > 20


def test_long_to_wide_uses_the_tasks_that_its_readings_ask_for(spark, sf0001, monkeypatch):
    monkeypatch.setattr(panel, "task_count", lambda *tables: 50)
    assert most_tasks(panel.build_long_to_wide(spark, sf0001)) == 50


def test_filled_stretches_use_the_given_tasks(readings):
    day = F.floor(F.col("time") / 86_400_000_000)
    filled = forward_fill(readings, ["value"], "stay_id", block=day, tasks=50)
    assert filled.count() == 40 * 288
    assert most_tasks(filled) > 30


def test_scores_fill_only_instants_they_use_in_as_many_tasks_as_these_ask_for(spark, sf0001, monkeypatch):
    asked = []
    monkeypatch.setattr(severity, "task_count", lambda table: asked.append(table) or 50)
    assert severity.build_organ_failure_scores(spark, sf0001).count() > 0
    assert asked[0].where(F.coalesce(*severity.MEASURES).isNull()).count() == 0
