"""The HiRID-shaped adapter on small made-up rows."""

import datetime as dt

import pytest

from wardflow.plans import hirid

T0 = dt.datetime(2150, 5, 1, 10, 0)
H = 3_600_000_000


def _tables(spark):
    general = spark.createDataFrame([(1, T0, "M", 65.0, "alive"), (2, T0, "F", 70.0, "dead"),
                                     (3, T0, "F", 50.0, None)],
                                    "patientid long, admissiontime timestamp_ntz, sex string, age double, "
                                    "discharge_status string")
    imputed = spark.createDataFrame([(1, 3600.0), (1, 86400.0), (2, 7200.0), (2, None)],
                                    "patientid long, reldatetime double")
    reference = spark.createDataFrame([
        ("Observation", 200, "Heart rate"), ("Observation", 310, "Respiratory rate"),
        ("Observation", 10000400, "Body weight"), ("Pharma", 1000, "Noradrenaline"), ("Pharma", None, "Broken")],
        "`Source Table` string, ID long, `Variable Name` string")
    return general, imputed, reference


def test_stay_rows(spark):
    general, imputed, _ = _tables(spark)
    labels = {r["patient"]: r for r in hirid.stay_labels(general, imputed).collect()}
    assert set(labels) == {"hirid-1", "hirid-2"}
    assert (labels["hirid-1"]["mortality"], labels["hirid-1"]["discharge_location"]) == (0, "unknown")
    assert (labels["hirid-2"]["mortality"], labels["hirid-2"]["discharge_location"]) == (1, "death")
    assert labels["hirid-1"]["lengthofstay"] == pytest.approx(1.0)
    assert labels["hirid-1"]["uniquepid"] == "hirid-1" and labels["hirid-1"]["unit_type"] is None

    obs = spark.createDataFrame([
        (T0 + dt.timedelta(hours=1), 1, 70.0, 10000400), (T0 + dt.timedelta(hours=2), 1, 72.0, 10000400),
        (T0 + dt.timedelta(hours=6), 1, 99.0, 10000400), (T0 + dt.timedelta(hours=1), 1, 180.0, 10000450)],
        "datetime timestamp_ntz, patientid long, value double, variableid long")
    flat = {r["patient"]: tuple(r)[1:] for r in hirid.stay_flat(general, obs).collect()}
    assert flat["hirid-1"] == ("M", 65.0, 180.0, 71.0)
    assert flat["hirid-2"] == ("F", 70.0, None, None)


def test_observations_and_pharma(spark):
    general, imputed, reference = _tables(spark)
    obs = spark.createDataFrame([
        (T0 + dt.timedelta(hours=1), 1, 80.0, 200), (T0 + dt.timedelta(hours=1), 1, 18.0, 310),
        (T0 + dt.timedelta(hours=1), 1, 1.0, 999), (T0 + dt.timedelta(days=2), 1, 81.0, 200),
        (T0 + dt.timedelta(hours=1), 2, float("nan"), 200)],
        "datetime timestamp_ntz, patientid long, value double, variableid long")
    got = sorted(tuple(r) for r in hirid.chart_events(obs, general, imputed, reference).collect())
    assert got == [(1, H, "Heart rate", 80.0), (1, H, "Respiratory rate id=310", 18.0)]
    pharma = spark.createDataFrame([(1, 1000, T0 + dt.timedelta(hours=2), 5.0, "µg", "iv"),
                                    (2, 1000, T0 + dt.timedelta(hours=3), 1.0, "g", None),
                                    (1, 4242, T0, 1.0, "mg", "po")],
                                   "patientid long, pharmaid long, givenat timestamp_ntz, givendose double, "
                                   "doseunit string, route string")
    got = sorted(tuple(r) for r in hirid.medications(pharma, general, imputed, reference).collect())
    assert got == [(1, 2 * H, 2 * H, pytest.approx(0.005), "mg", "iv", "Noradrenaline")]
