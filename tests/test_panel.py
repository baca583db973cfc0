"""Panels, resampling and per-instant tables."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_tables
from wardflow.operators.fill import forward_fill
from wardflow.plans import panel

CASES = [
    (panel.build_resampled, panel.RESAMPLED_SQL),
    (panel.build_time_features, panel.TIME_FEATURES_SQL),
    (panel.build_gcs_total, panel.GCS_TOTAL_SQL),
    (panel.build_join_components, panel.JOIN_COMPONENTS_SQL),
    (panel.build_los_from_events, panel.LOS_FROM_EVENTS_SQL),
    (panel.build_admission_mean, panel.ADMISSION_MEAN_SQL),
    (panel.build_fit_quantiles, panel.FIT_QUANTILES_SQL),
    (panel.build_robust_scale, panel.ROBUST_SCALE_SQL),
    (panel.build_trim_percentiles, panel.TRIM_PERCENTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same_rows(job(spark, d), d, sql) >= 0


def _readings(spark, rows):
    return spark.createDataFrame(rows, "patient string, time long, variable string, value double")


def test_hourly_panel_example(spark):
    h = _readings(spark, [("mimic4-1", s * 1_000_000, "heart_rate", v)
                          for s, v in [(0, 10.0), (3600, 20.0), (5400, 40.0), (10800, 60.0)]])
    vm = spark.createDataFrame([("heart_rate", "mean", None, None)],
                               "blended string, agg_method string, user_min double, user_max double")
    stays = spark.createDataFrame([(1, "2031-01-01 06:30:00")], "stay_id long, intime string").withColumn(
        "intime", F.col("intime").cast("timestamp_ntz"))
    got = {r["time"]: (r["heart_rate"], r["hour"]) for r in panel.hourly_panel(h, vm, stays).collect()}
    assert got == {1: (30.0, 7.5 / 24), 2: (60.0, 8.5 / 24)}


def test_hourly_panel_last_values_break_ties_by_value(spark):
    # The two latest readings share the instant 7200 s, which is capped into
    # hour 1 (the last grid hour); of the tied readings the larger wins.
    h = _readings(spark, [("mimic4-2", s * 1_000_000, "vent_mode", v)
                          for s, v in [(3700, 1.0), (7200, 3.0), (7200, 2.0)]]
                  + [("mimic4-2", 3900 * 1_000_000, "heart_rate", 80.0)])
    vm = spark.createDataFrame([("vent_mode", "last", None, None), ("heart_rate", "mean", None, None)],
                               "blended string, agg_method string, user_min double, user_max double")
    stays = spark.createDataFrame([(2, "2031-01-01 23:00:00")], "stay_id long, intime string").withColumn(
        "intime", F.col("intime").cast("timestamp_ntz"))
    got = [(r["time"], r["hour"], r["vent_mode"], r["heart_rate"]) for r in panel.hourly_panel(h, vm, stays).collect()]
    assert got == [(1, 0.0, 3.0, 80.0)]


def test_hourly_panel_keeps_empty_grid_hours(spark):
    h = _readings(spark, [("mimic4-3", s * 1_000_000, "heart_rate", v) for s, v in [(3600, 1.0), (4 * 3600 + 5, 2.0)]])
    vm = spark.createDataFrame([("heart_rate", "mean", None, None)],
                               "blended string, agg_method string, user_min double, user_max double")
    stays = spark.createDataFrame([(9, "2031-01-01 00:00:00")], "stay_id long, intime string").withColumn(
        "intime", F.col("intime").cast("timestamp_ntz"))
    got = sorted((r["time"], r["heart_rate"]) for r in panel.hourly_panel(h, vm, stays).collect())
    assert got == [(1, 1.0), (2, None), (3, None), (4, 2.0)]


def test_hourly_panel_grid_is_dense_and_matches_resampling(spark, sf001):
    p = panel.build_hourly_panel(spark, sf001)
    names = [c for c in p.columns if c not in ("patient", "time", "hour")]
    long = p.unpivot(["patient", "time"], names, "variable", "value").where(F.col("value").isNotNull())
    con = duckdb_tables(sf001)
    exp = con.execute(f"SELECT patient, hour AS time, variable, value FROM ({panel.RESAMPLED_SQL}) WHERE hour >= 1").fetchall()
    got = long.collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 6)) for r in got) == sorted(
        (r[0], r[1], r[2], round(r[3], 6)) for r in exp)
    n_grid = con.execute(f"""
        SELECT sum(floor((greatest(floor(mx / 1000000), 3601) - 1) / 3600))
        FROM (SELECT patient, max(time) mx FROM ({panel._H}) WHERE time >= 0 GROUP BY 1)""").fetchall()[0][0]
    assert p.count() == n_grid
    assert p.groupBy("patient", "time").count().where("count > 1").count() == 0


def test_forward_fill_example(spark):
    df = spark.createDataFrame([("A", 1, None), ("A", 2, 5.0), ("A", 3, None), ("B", 1, None)],
                               "patient string, time long, x double")
    got = {(r[0], r[1]): r[2] for r in forward_fill(df, ["x"]).collect()}
    assert got == {("A", 1): None, ("A", 2): 5.0, ("A", 3): 5.0, ("B", 1): None}


def test_format_wide_clamps_and_derives_gcs(spark):
    vm = spark.createDataFrame([
        ("x", 0.0, 100.0), ("glasgow_coma_score", 3.0, 15.0), ("glasgow_coma_score_eye", 1.0, 4.0),
        ("glasgow_coma_score_motor", 1.0, 6.0), ("glasgow_coma_score_verbal", 1.0, 5.0)],
        "blended string, user_min double, user_max double")
    h = _readings(spark, [("p", 1, "x", -1.0), ("p", 2, "x", 50.0), ("p", 3, "x", 120.0), ("p", 4, "y", 1.0),
                          ("p", 5, "glasgow_coma_score_eye", 9.0), ("p", 5, "glasgow_coma_score_motor", 6.0),
                          ("p", 5, "glasgow_coma_score_verbal", 5.0), ("p", 6, "glasgow_coma_score_eye", 3.0)])
    got = {r["time"]: r for r in panel.format_wide(h, vm).collect()}
    assert [got[t]["x"] for t in (1, 2, 3, 4)] == [0.0, 50.0, 100.0, None]
    assert got[5]["glasgow_coma_score"] == 15.0
    assert got[6]["glasgow_coma_score"] is None


def test_clean_panel_keeps_rows_and_fills_within_stays(spark, sf001):
    cleaned = panel.run_clean_panel(spark, sf001)
    raw = panel.build_hourly_panel(spark, sf001)
    assert cleaned.count() == raw.count()
    assert cleaned.select("heart_rate").where(F.col("heart_rate").isNotNull()).count() >= \
        raw.select("heart_rate").where(F.col("heart_rate").isNotNull()).count()


def test_drug_exposure_hours_cover_interval_plus_tail_within_grid(spark):
    h = 3_600_000_000
    readings = _readings(spark, [("mimic4-1", 0, "heart_rate", 80.0), ("mimic4-1", 5 * h, "heart_rate", 90.0)])
    meds = spark.createDataFrame([
        ("mimic4-1", h // 2, h, "propofol"),            # [0.5 h, 3 h]: hours 1-3 (hour 0 is not in the panel)
        ("mimic4-1", 2 * h, 2 * h, "propofol"),         # [2 h, 4 h]: closed, so it reaches hour 4
        ("mimic4-1", 4 * h + h // 2, 9 * h, "heparin"),  # capped at the last grid hour, 4
        ("mimic4-1", -3 * h, -3 * h + h // 2, "insulin"),  # over before hour 1 starts
        ("mimic4-2", 0, h, "propofol"),                  # a stay without readings has no grid
    ], "patient string, start long, end long, variable string")
    got = sorted(tuple(r) for r in panel.drug_exposure_hours(readings, meds).collect())
    assert got == [("mimic4-1", 1, "propofol"), ("mimic4-1", 2, "propofol"), ("mimic4-1", 3, "propofol"),
                   ("mimic4-1", 4, "heparin"), ("mimic4-1", 4, "propofol")]
