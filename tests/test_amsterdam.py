"""The AmsterdamUMCdb-shaped adapter on small made-up rows."""

import pytest

from wardflow.plans import amsterdam

MS = 1_000  # microseconds per millisecond
HOUR_MS = 3_600_000

ADMISSIONS = ("admissionid long, patientid long, lengthofstay long, gender string, agegroup string, "
              "weightgroup string, heightgroup string, specialty string, destination string, origin string")


def _admissions(spark):
    return spark.createDataFrame([
        (1, 100, 48, "Man", "60-69", "80-89", "170-179", "Cardiochirurgie", "Overleden", "Huis"),
        (2, 101, 24, "Vrouw", "80+", None, "159-", "Interne Geneeskunde", "Huis", "Somewhere new"),
        (3, 101, 10, None, None, "59-", None, None, None, None),
    ], ADMISSIONS)


def test_stay_rows(spark):
    labels = {r["patient"]: r for r in amsterdam.stay_labels(_admissions(spark)).collect()}
    assert labels["amsterdam-1"]["mortality"] == 1 and labels["amsterdam-2"]["mortality"] == 0
    assert labels["amsterdam-1"]["lengthofstay"] == pytest.approx(2.0)
    assert labels["amsterdam-1"]["origin"] == "Home" and labels["amsterdam-2"]["origin"] == "Somewhere new"
    assert labels["amsterdam-3"]["origin"] is None and labels["amsterdam-3"]["mortality"] == 0
    flat = {r["patient"]: tuple(r)[1:] for r in amsterdam.stay_flat(_admissions(spark)).collect()}
    assert flat == {"amsterdam-1": ("M", 60.0, 170.0, 80.0), "amsterdam-2": ("F", 80.0, 159.0, None),
                    "amsterdam-3": (None, None, None, 59.0)}


def test_readings_and_coma_scores(spark):
    numeric = spark.createDataFrame([(1, "Hartfrequentie", 80.0, HOUR_MS), (1, "Hartfrequentie", 81.0, 49 * HOUR_MS),
                                     (2, "Temp", float("nan"), HOUR_MS)],
                                    "admissionid long, item string, value double, measuredat long")
    # List answers: eye 6732 code 1 -> 4, motor 6734 code 1 -> 6, verbal 6735 code 1 -> 5; one
    # instant lacks the verbal part; one answer is text and is not a number.
    items = spark.createDataFrame([
        (1, "Actief openen van de ogen", 6732, "Spontaan", 1, 2 * HOUR_MS),
        (1, "Beste motore reactie", 6734, "Volgt verbale commando's op", 1, 2 * HOUR_MS),
        (1, "Beste verbale reactie", 6735, "Georiënteerd", 1, 2 * HOUR_MS),
        (1, "Actief openen van de ogen", 6732, "Geen", 4, 3 * HOUR_MS),
        (1, "Beste motore reactie", 6734, "Geen", 6, 3 * HOUR_MS),
        (2, "Score", 99, "7", None, HOUR_MS),
    ], "admissionid long, item string, itemid long, value string, valueid long, measuredat long")
    got = sorted(tuple(r) for r in amsterdam.chart_events(_admissions(spark), numeric, items).collect())
    h = 3_600_000_000
    assert got == sorted([
        (1, h, "Hartfrequentie", 80.0), (2, h, "Score", 7.0),
        (1, 2 * h, "glasgow_coma_score_eye", 4.0), (1, 2 * h, "glasgow_coma_score_motor", 6.0),
        (1, 2 * h, "glasgow_coma_score_verbal", 5.0), (1, 2 * h, "glasgow_coma_score", 15.0),
        (1, 3 * h, "glasgow_coma_score_eye", 1.0), (1, 3 * h, "glasgow_coma_score_motor", 1.0)])


def test_medications(spark):
    drugs = spark.createDataFrame([
        (1, "Noradrenaline", 0, HOUR_MS, 2.0, "g"), (1, "Fentanyl", 10, None, 50.0, "µg"),
        (2, "Paracetamol", 30 * HOUR_MS, 31 * HOUR_MS, 1.0, "g"), (2, "Heparine", 500, 100, 5.0, "IE")],
        "admissionid long, item string, start long, stop long, dose double, doseunit string")
    got = sorted(tuple(r) for r in amsterdam.medications(drugs, _admissions(spark)).collect())
    assert got == [(1, 0, HOUR_MS * MS, 2000.0, "mg", None, "Noradrenaline"),
                   (1, 10 * MS, 10 * MS, pytest.approx(0.05), "mg", None, "Fentanyl")]
