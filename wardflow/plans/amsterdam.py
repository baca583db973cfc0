"""Extraction from an AmsterdamUMCdb-shaped database: offsets in milliseconds.

One ``admissions`` table holds each ICU admission with its length of stay in
hours and banded demographics (``60-69``, ``80+``).  Readings come from a
numeric table and a list table of coded answers, both timed in milliseconds
since admission; drugs have a start and a stop.  Texts are Dutch: a
destination of ``Overleden`` means the patient died, and admission origins
are translated to English before they are mapped to shared categories.

Coma-scale answers in the list table are decoded from their answer codes
(``valueid``), so they are kept even though their text is not a number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, Settings
from wardflow.functions.codes import convert_dose, decode_gcs, map_literal, recode_death
from wardflow.functions.keys import namespace_id
from wardflow.functions.text import band_to_number, parse_double
from wardflow.functions.timeops import offset_from_number, within_stay_window

SOURCE = "amsterdam"
# The single hospital of the database, used as every stay's care site.
CARE_SITE = "Amsterdam University Medical Center"
# Sex labels of the admissions table, as the pooled table's codes.
GENDER_CODES = {"Man": "M", "Vrouw": "F"}
# Admission origins, Dutch to English.
ORIGIN_TRANSLATIONS = {
    "Verpleegafdeling zelfde ziekenhuis": "nursing department of the same hospital",
    "Eerste Hulp afdeling zelfde ziekenhuis": "emergency department of the same hospital",
    "CCU/IC zelfde ziekenhuis": "CCU/IC of the same hospital",
    "Special/Medium care zelfde ziekenhuis": "special/medium care from the same hospital",
    "Huis": "Home",
    "Recovery zelfde ziekenhuis (alleen bij niet geplande IC-opname)":
        "recovery from the same hospital (only in case of unplanned IC admission)",
    "Verpleegafdeling ander ziekenhuis": "nursing department from other hospital",
    "Special/Medium care ander ziekenhuis": "special/medium care from other hospital",
    "CCU/IC ander ziekenhuis": "CCU/IC from other hospital",
    "Eerste Hulp afdeling ander ziekenhuis": "emergency department from other hospital",
    "Recovery ander ziekenhuis": "recovery from other hospital",
    "Anders": "Other",
    "Operatiekamer vanaf verpleegafdeling zelfde ziekenhuis": "operating room from nuring ward of the same hospital",
    "Andere locatie zelfde ziekenhuis, transport per ambulance":
        "different location of the same hospital, transport by ambulance",
    "Operatiekamer vanaf Eerste Hulp afdeling zelfde ziekenhuis":
        "operating room from emergency department of the same hospital",
}
# Dose units converted to milligrams: unit -> (factor, new unit).
DOSE_RULES = {"g": (1000.0, "mg"), "µg": (0.001, "mg")}
# Names given to the decoded coma-scale components and total; a registry for
# this database lists them as their own source labels.
GCS_NAMES = {"eye": "glasgow_coma_score_eye", "motor": "glasgow_coma_score_motor",
             "verbal": "glasgow_coma_score_verbal", "total": "glasgow_coma_score"}


def stays(admissions: DataFrame) -> DataFrame:
    """Stay key and length of stay in days."""
    return admissions.select(F.col("admissionid").alias("stay_id"),
                             (F.col("lengthofstay").cast("double") / F.lit(24.0)).alias("los"))


def stay_labels(admissions: DataFrame, source: str = SOURCE) -> DataFrame:
    """One outcome row per admission: death from the destination, unit type from the specialty."""
    origin = F.col("origin")
    return admissions.select(
        namespace_id(source, F.col("admissionid")).alias("patient"),
        namespace_id(source, F.col("patientid")).alias("uniquepid"),
        F.col("admissionid").cast("long").alias("hadm_id"),
        (F.col("lengthofstay").cast("double") / F.lit(24.0)).alias("lengthofstay"),
        recode_death(F.col("destination")).alias("mortality"),
        F.col("specialty").alias("unit_type"),
        F.coalesce(F.try_element_at(map_literal(ORIGIN_TRANSLATIONS), origin), origin).alias("origin"),
        F.col("destination").alias("discharge_location"),
        F.lit(CARE_SITE).alias("care_site"),
    )


def stay_flat(admissions: DataFrame, source: str = SOURCE) -> DataFrame:
    """One demographic row per admission; banded values become their first number."""
    return admissions.select(
        namespace_id(source, F.col("admissionid")).alias("patient"),
        F.try_element_at(map_literal(GENDER_CODES), F.col("gender")).alias("sex"),
        band_to_number(F.col("agegroup")).alias("age"),
        band_to_number(F.col("heightgroup")).alias("height"),
        band_to_number(F.col("weightgroup")).alias("weight"),
    )


def _in_window(events: DataFrame, admissions: DataFrame, settings: Settings) -> DataFrame:
    ev = events.join(stays(admissions), "stay_id")
    return ev.where(within_stay_window(F.col("time"), F.col("los"), settings.preadm_anteriority_days))


def numeric_events(numeric: DataFrame, admissions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Numeric readings as ``stay_id, time, variable, value`` inside the stay window."""
    ev = numeric.select(F.col("admissionid").alias("stay_id"),
                        offset_from_number(F.col("measuredat"), "ms").alias("time"),
                        F.col("item").alias("variable"), F.col("value").cast("double").alias("value"))
    ev = ev.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return _in_window(ev, admissions, settings).select("stay_id", "time", "variable", "value")


def list_events(items: DataFrame, admissions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Readings of the list table whose text is a number."""
    ev = items.select(F.col("admissionid").alias("stay_id"),
                      offset_from_number(F.col("measuredat"), "ms").alias("time"),
                      F.col("item").alias("variable"), parse_double(F.trim(F.col("value"))).alias("value"))
    ev = ev.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return _in_window(ev, admissions, settings).select("stay_id", "time", "variable", "value")


def coma_scale_events(items: DataFrame, admissions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Coma-scale components decoded from list answers, plus their total.

    Components charted at the same instant are averaged; the total is their
    sum when all three are present at that instant.
    """
    component, score = decode_gcs(F.col("itemid"), F.col("valueid"))
    ev = items.select(F.col("admissionid").alias("stay_id"),
                      offset_from_number(F.col("measuredat"), "ms").alias("time"),
                      component.alias("component"), score.alias("score"))
    ev = _in_window(ev.where(F.col("component").isNotNull() & F.col("score").isNotNull()), admissions, settings)
    per_instant = ev.groupBy("stay_id", "time").agg(
        *[F.avg(F.when(F.col("component") == c, F.col("score"))).alias(c) for c in ("eye", "motor", "verbal")])
    rows = F.array(*[F.struct(F.lit(GCS_NAMES[c]).alias("variable"), F.col(c).alias("value"))
                     for c in ("eye", "motor", "verbal")],
                   F.struct(F.lit(GCS_NAMES["total"]).alias("variable"),
                            (F.col("eye") + F.col("motor") + F.col("verbal")).alias("value")))
    return (per_instant.select("stay_id", "time", F.explode(rows).alias("r"))
            .select("stay_id", "time", "r.variable", "r.value").where(F.col("value").isNotNull()))


def chart_events(admissions: DataFrame, numeric: DataFrame, items: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Every reading: numeric items, numeric list answers and decoded coma scores."""
    return reduce(DataFrame.unionByName, [numeric_events(numeric, admissions, settings),
                                          list_events(items, admissions, settings),
                                          coma_scale_events(items, admissions, settings)])


def medications(drugs: DataFrame, admissions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drug items as exposure intervals; grams and micrograms become milligrams."""
    dose, unit = convert_dose(F.col("dose").cast("double"), F.col("doseunit"), DOSE_RULES)
    start = offset_from_number(F.col("start"), "ms")
    end = F.coalesce(offset_from_number(F.col("stop"), "ms"), start)
    ev = drugs.select(F.col("admissionid").alias("stay_id"), start.alias("start"), end.alias("end"),
                      dose.alias("dose"), unit.alias("dose_unit"), F.lit(None).cast("string").alias("route"),
                      F.col("item").alias("original_drugname"))
    ev = ev.join(stays(admissions), "stay_id").where(
        within_stay_window(F.col("start"), F.col("los"), settings.preadm_anteriority_days)
        & (F.col("start") <= F.col("end")))
    return ev.select("stay_id", "start", "end", "dose", "dose_unit", "route", "original_drugname")

