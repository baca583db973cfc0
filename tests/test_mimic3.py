"""The MIMIC-III-shaped adapter on small made-up rows."""

import datetime as dt

import pytest

from wardflow.plans import mimic3

HOUR = 3_600_000_000
T0 = dt.datetime(2101, 3, 1, 8, 0)


def _icustays(spark):
    return spark.createDataFrame([
        (1, 10, 100, "MICU", "MICU", T0, T0 + dt.timedelta(days=2), 2.0),
        (1, 11, 101, "SICU", "SICU", T0 + dt.timedelta(days=30), None, None),
        (2, 12, 102, "CCU", "CCU", None, None, None),
    ], "SUBJECT_ID long, HADM_ID long, ICUSTAY_ID long, FIRST_CAREUNIT string, LAST_CAREUNIT string, "
       "INTIME timestamp_ntz, OUTTIME timestamp_ntz, LOS double")


def _items(spark):
    return spark.createDataFrame([
        (226512, "Admission Weight (Kg)", "General"), (226707, "Height", "General"), (220045, "Heart Rate", "Vitals"),
        (50971, "Potassium", "Chemistry"), (225158, "NaCl 0.9%", "Fluids"), (30018, ".9% Normal Saline", "Fluids")],
        "ITEMID long, LABEL string, CATEGORY string")


def test_stays_and_demographics(spark):
    adm = spark.createDataFrame([(10, "EMERGENCY ROOM ADMIT", "HOME", 0), (12, "CLINIC REFERRAL", "DEAD/EXPIRED", 1)],
                                "HADM_ID long, ADMISSION_LOCATION string, DISCHARGE_LOCATION string, "
                                "HOSPITAL_EXPIRE_FLAG long")
    labels = {r["patient"]: r for r in mimic3.stay_labels(_icustays(spark), adm).collect()}
    # The stay without an admission time is dropped; the one without its admission keeps its row.
    assert set(labels) == {"mimic3-100", "mimic3-101"}
    assert (labels["mimic3-100"]["mortality"], labels["mimic3-100"]["origin"]) == (0, "EMERGENCY ROOM ADMIT")
    assert labels["mimic3-101"]["mortality"] is None and labels["mimic3-101"]["care_site"] == mimic3.CARE_SITE

    patients = spark.createDataFrame([(1, "M", dt.datetime(2051, 3, 2)), (2, "F", dt.datetime(1801, 1, 1))],
                                     "SUBJECT_ID long, GENDER string, DOB timestamp_ntz")
    chart = spark.createDataFrame([
        (100, T0 + dt.timedelta(hours=1), 226512, 80.0), (100, T0 + dt.timedelta(hours=2), 226707, 70.0),
        (100, T0 + dt.timedelta(hours=9), 226512, 99.0)],
        "ICUSTAY_ID long, CHARTTIME timestamp_ntz, ITEMID long, VALUENUM double")
    flat = {r["patient"]: r for r in mimic3.stay_flat(_icustays(spark), patients, chart, _items(spark)).collect()}
    days = (T0.date() - dt.date(2051, 3, 2)).days
    assert flat["mimic3-100"]["sex"] == "M" and flat["mimic3-100"]["age"] == float(int(days * 86400 / 3.154e7))
    assert flat["mimic3-100"]["weight"] == 80.0 and flat["mimic3-100"]["height"] == pytest.approx(70 * 2.54)
    assert flat["mimic3-101"]["weight"] is None


def test_events_and_drugs(spark):
    vm = spark.createDataFrame([("heart_rate", "Heart Rate"), ("potassium", "Potassium")],
                               "blended string, source_label string")
    chart = spark.createDataFrame([
        (100, T0 + dt.timedelta(hours=1), 220045, 88.0), (100, T0 + dt.timedelta(days=3), 220045, 90.0),
        (None, T0, 220045, 70.0)], "ICUSTAY_ID long, CHARTTIME timestamp_ntz, ITEMID long, VALUENUM double")
    got = [tuple(r) for r in mimic3.chart_events(chart, _icustays(spark), _items(spark), vm).collect()]
    assert got == [(100, HOUR, "Heart Rate", 88.0)]
    labs = spark.createDataFrame([(10, 50971, T0 - dt.timedelta(hours=2), 4.0)],
                                 "HADM_ID long, ITEMID long, CHARTTIME timestamp_ntz, VALUENUM double")
    got = [tuple(r) for r in mimic3.admission_events(labs, _icustays(spark), _items(spark), vm).collect()]
    assert got == [(100, -2 * HOUR, "Potassium", 4.0)]

    mv = spark.createDataFrame([(100, T0, T0 + dt.timedelta(hours=1), 225158, 500.0, "uL"),
                                (None, T0, T0, 225158, 1.0, "mL")],
                               "ICUSTAY_ID long, STARTTIME timestamp_ntz, ENDTIME timestamp_ntz, ITEMID long, "
                               "AMOUNT double, AMOUNTUOM string")
    cv = spark.createDataFrame([(100, T0 + dt.timedelta(hours=3), 30018, 250.0, "ml", "IV Drip")],
                               "ICUSTAY_ID long, CHARTTIME timestamp_ntz, ITEMID long, AMOUNT double, "
                               "AMOUNTUOM string, ORIGINALROUTE string")
    got = sorted(tuple(r) for r in mimic3.drug_inputs(mv, cv, _icustays(spark), _items(spark)).collect())
    assert got[0][:3] == (100, 0, HOUR) and got[0][6] == "NaCl 0.9%"
    assert got[0][3] == pytest.approx(0.5) and got[0][4] == "mL"
    assert got[1][:3] == (100, 3 * HOUR, 3 * HOUR) and got[1][5:] == ("IV Drip", ".9% Normal Saline")
    assert len(got) == 2
