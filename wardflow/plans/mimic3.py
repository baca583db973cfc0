"""Extraction from a MIMIC-III-shaped database.

The layout follows the MIMIC-IV one (:mod:`wardflow.plans.mimic4`) with
upper-case column names and three differences: ICU stays are keyed
``ICUSTAY_ID`` and joined to their admission with a left join; age comes
from the date of birth (birth dates shifted far into the past mark very old
patients); and drugs arrive in two input tables, one with start and end
times and one with a single chart time and a route.  Column names are
lower-cased on entry so the MIMIC-IV operators apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, Settings
from wardflow.functions.codes import convert_dose, derive_age
from wardflow.functions.keys import namespace_id
from wardflow.functions.timeops import offset_from_timestamp, within_stay_window
from wardflow.operators.joins import bounded_broadcast
from wardflow.plans import mimic4

SOURCE = "mimic3"
# The single hospital of the database, used as every stay's care site.
CARE_SITE = "Beth Israel Deaconess Medical Center"


def lower_columns(df: DataFrame) -> DataFrame:
    """The same table with lower-case column names."""
    return df.toDF(*[c.lower() for c in df.columns])


def icu_stays(icustays: DataFrame) -> DataFrame:
    """Stays with an admission time, keyed ``stay_id``."""
    return lower_columns(icustays).withColumnRenamed("icustay_id", "stay_id").where(F.col("intime").isNotNull())


def stay_labels(icustays: DataFrame, admissions: DataFrame, source: str = SOURCE) -> DataFrame:
    """One outcome row per stay; a stay without its admission keeps its row with NULL outcome fields."""
    adm = lower_columns(admissions).select("hadm_id", "hospital_expire_flag", "admission_location",
                                           "discharge_location")
    return icu_stays(icustays).join(adm, "hadm_id", "left").select(
        namespace_id(source, F.col("stay_id")).alias("patient"),
        namespace_id(source, F.col("subject_id")).alias("uniquepid"),
        "hadm_id",
        F.col("los").cast("double").alias("lengthofstay"),
        F.col("hospital_expire_flag").cast("int").alias("mortality"),
        F.col("first_careunit").alias("unit_type"),
        F.col("admission_location").alias("origin"),
        "discharge_location",
        F.lit(CARE_SITE).alias("care_site"),
    )


def stay_flat(icustays: DataFrame, patients: DataFrame, chart: DataFrame, items: DataFrame,
              settings: Settings = DEFAULT, source: str = SOURCE) -> DataFrame:
    """One demographic row per stay: sex, age from birth date, early height and weight."""
    stays = icu_stays(icustays)
    body = mimic4.early_body_size(lower_columns(chart).withColumnRenamed("icustay_id", "stay_id"), stays,
                                  lower_columns(items), settings.flat_hr_from_adm)
    people = lower_columns(patients).select("subject_id", "gender", "dob")
    return (
        stays.select("stay_id", "subject_id", "intime")
        .join(people, "subject_id", "left")
        .join(body, "stay_id", "left")
        .select(
            namespace_id(source, F.col("stay_id")).alias("patient"),
            F.col("gender").alias("sex"),
            derive_age(F.col("dob"), F.col("intime")).alias("age"),
            F.col("height").cast("double"),
            F.col("weight").cast("double"),
        )
    )


def chart_events(chart: DataFrame, icustays: DataFrame, items: DataFrame, variable_map: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Bedside readings of registry variables inside their stay window."""
    return mimic4.chart_events(lower_columns(chart).withColumnRenamed("icustay_id", "stay_id"),
                               icu_stays(icustays), lower_columns(items), variable_map, settings)


def admission_events(events: DataFrame, icustays: DataFrame, items: DataFrame, variable_map: DataFrame,
                     value: str = "valuenum", settings: Settings = DEFAULT) -> DataFrame:
    """Admission-level readings (labs, outputs) copied to every stay whose window holds them."""
    ev = lower_columns(events)
    if value != "valuenum":
        ev = ev.withColumn("valuenum", F.col(value).cast("double"))
    return mimic4.lab_events(ev, icu_stays(icustays), lower_columns(items), variable_map, settings)


def drug_inputs(timed: DataFrame, charted: DataFrame, icustays: DataFrame, items: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Drugs of both input tables as exposure intervals with doses in common units.

    Timed inputs have a start and an end; charted inputs have one time, used
    as start and end, and a route.  Rows without a stay are dropped.
    """
    labels = bounded_broadcast(lower_columns(items).select("itemid", "label"))
    mv = lower_columns(timed).select(
        F.col("icustay_id").alias("stay_id"), F.col("starttime").alias("t0"), F.col("endtime").alias("t1"),
        "itemid", "amount", "amountuom", F.lit(None).cast("string").alias("route"))
    cv = lower_columns(charted).select(
        F.col("icustay_id").alias("stay_id"), F.col("charttime").alias("t0"), F.col("charttime").alias("t1"),
        "itemid", "amount", "amountuom", F.col("originalroute").cast("string").alias("route"))
    stays = icu_stays(icustays).select("stay_id", "intime", "los")
    ev = mv.unionByName(cv).where(F.col("stay_id").isNotNull()).join(labels, "itemid").join(stays, "stay_id")
    start = offset_from_timestamp(F.col("t0"), F.col("intime"))
    end = offset_from_timestamp(F.coalesce(F.col("t1"), F.col("t0")), F.col("intime"))
    ev = ev.withColumns({"start": start, "end": end}).where(
        within_stay_window(F.col("start"), F.col("los"), settings.preadm_anteriority_days)
        & (F.col("start") <= F.col("end")))
    dose, unit = convert_dose(F.col("amount"), F.col("amountuom"))
    return ev.select("stay_id", "start", "end", dose.alias("dose"), unit.alias("dose_unit"), "route",
                     F.col("label").alias("original_drugname"))
