"""Extraction from a HiRID-shaped database: one admission per patient.

A general table gives each patient's admission time, sex, age and discharge
status; the patient is also the stay.  The length of stay is not stored: it
is the last relative time of the imputed-stage table.  Readings
(observations) and drug doses (pharma records) are keyed by numeric ids,
named through a variable reference table, and timed by timestamps.  Height
and weight are early observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, MICROS_PER_HOUR, Settings
from wardflow.functions.codes import convert_dose, map_literal
from wardflow.functions.keys import namespace_id
from wardflow.functions.timeops import offset_from_timestamp, within_stay_window
from wardflow.operators.joins import bounded_broadcast

SOURCE = "hirid"
# The single hospital of the database, used as every stay's care site.
CARE_SITE = "Bern University Hospital"
# Observation ids of early body size.
WEIGHT_ID, HEIGHT_ID = 10000400, 10000450
# Observation ids given their own names instead of those in the variable reference table.
OBSERVATION_NAME_OVERRIDES = {310: "Respiratory rate id=310", 5685: "Respiratory rate id=5685"}
# Discharge status to mortality and to discharge place.
STATUS_MORTALITY = {"dead": 1, "alive": 0}
STATUS_DISCHARGE = {"dead": "death", "alive": "unknown"}
# Dose units converted to milligrams: unit -> (factor, new unit).
DOSE_RULES = {"g": (1000.0, "mg"), "µg": (0.001, "mg")}


def variable_names(reference: DataFrame, source_table: str,
                   overrides: dict[int, str] | None = None) -> DataFrame:
    """``id -> name`` for one source table (``Observation`` or ``Pharma``) of the reference.

    Rows with a missing field are ignored; ``overrides`` replace or add names.
    """
    ref = reference.select(F.col("Source Table").alias("src"), F.col("ID").cast("long").alias("id"),
                           F.col("Variable Name").alias("name"))
    ref = ref.where(F.col("src").isNotNull() & F.col("id").isNotNull() & F.col("name").isNotNull()
                    & (F.col("src") == source_table)).select("id", "name").dropDuplicates(["id"])
    if overrides:
        extra = F.try_element_at(map_literal(overrides), F.col("id"))
        ref = ref.select("id", F.coalesce(extra, F.col("name")).alias("name"))
        spark = reference.sparkSession
        added = spark.createDataFrame(list(overrides.items()), "id long, name string")
        ref = ref.unionByName(added.join(ref, "id", "left_anti"))
    return ref


def lengths_of_stay(imputed: DataFrame) -> DataFrame:
    """Length of stay in days: the last relative time (seconds) of each patient."""
    return imputed.where(F.col("reldatetime").isNotNull()).groupBy(F.col("patientid").alias("stay_id")).agg(
        (F.max("reldatetime").cast("double") / F.lit(86400.0)).alias("los"))


def stays(general: DataFrame, imputed: DataFrame) -> DataFrame:
    """Stay key, admission time and length of stay (NULL when the patient has no imputed rows)."""
    return general.select(F.col("patientid").alias("stay_id"), F.col("admissiontime").alias("intime")).join(
        lengths_of_stay(imputed), "stay_id", "left")


def stay_labels(general: DataFrame, imputed: DataFrame, source: str = SOURCE) -> DataFrame:
    """One outcome row per patient with a known discharge status."""
    status = F.col("discharge_status")
    rows = general.join(lengths_of_stay(imputed).withColumnRenamed("stay_id", "patientid"), "patientid", "left")
    return rows.where(F.try_element_at(map_literal(STATUS_MORTALITY), status).isNotNull()).select(
        namespace_id(source, F.col("patientid")).alias("patient"),
        namespace_id(source, F.col("patientid")).alias("uniquepid"),
        F.col("patientid").cast("long").alias("hadm_id"),
        F.col("los").alias("lengthofstay"),
        F.try_element_at(map_literal(STATUS_MORTALITY), status).cast("int").alias("mortality"),
        F.lit(None).cast("string").alias("unit_type"),
        F.lit(None).cast("string").alias("origin"),
        F.try_element_at(map_literal(STATUS_DISCHARGE), status).alias("discharge_location"),
        F.lit(CARE_SITE).alias("care_site"),
    )


def stay_flat(general: DataFrame, observations: DataFrame, hours: float = DEFAULT.flat_hr_from_adm,
              source: str = SOURCE) -> DataFrame:
    """Sex, age, and the mean height and weight observed before ``hours`` after admission."""
    adm = general.select("patientid", "admissiontime")
    early = (observations.select("patientid", "datetime", "variableid", "value")
             .where(F.col("variableid").isin(WEIGHT_ID, HEIGHT_ID))
             .join(adm, "patientid")
             .where(offset_from_timestamp(F.col("datetime"), F.col("admissiontime"))
                    < F.lit(int(hours * MICROS_PER_HOUR))))
    body = early.groupBy("patientid").agg(
        F.avg(F.when(F.col("variableid") == WEIGHT_ID, F.col("value"))).alias("weight"),
        F.avg(F.when(F.col("variableid") == HEIGHT_ID, F.col("value"))).alias("height"))
    return general.join(body, "patientid", "left").select(
        namespace_id(source, F.col("patientid")).alias("patient"),
        F.col("sex").cast("string").alias("sex"),
        F.col("age").cast("double").alias("age"),
        F.col("height").cast("double"),
        F.col("weight").cast("double"),
    )


def chart_events(observations: DataFrame, general: DataFrame, imputed: DataFrame, reference: DataFrame,
                 overrides: dict[int, str] | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Observations with a known name and a number, inside the stay window."""
    names = variable_names(reference, "Observation",
                           OBSERVATION_NAME_OVERRIDES if overrides is None else overrides)
    ev = (observations.select(F.col("patientid").alias("stay_id"), "datetime", F.col("variableid").alias("id"),
                              F.col("value").cast("double").alias("value"))
          .where(F.col("value").isNotNull() & ~F.isnan("value"))
          .join(bounded_broadcast(names), "id")
          .join(stays(general, imputed), "stay_id"))
    ev = ev.withColumn("time", offset_from_timestamp(F.col("datetime"), F.col("intime")))
    ev = ev.where(within_stay_window(F.col("time"), F.col("los"), settings.preadm_anteriority_days))
    return ev.select("stay_id", "time", F.col("name").alias("variable"), "value")


def medications(pharma: DataFrame, general: DataFrame, imputed: DataFrame, reference: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Point doses (start equals end) with their route; grams and micrograms become milligrams."""
    names = variable_names(reference, "Pharma")
    dose, unit = convert_dose(F.col("givendose").cast("double"), F.col("doseunit"), DOSE_RULES)
    ev = (pharma.select(F.col("patientid").alias("stay_id"), "givenat", F.col("pharmaid").alias("id"),
                        dose.alias("dose"), unit.alias("dose_unit"), F.col("route").cast("string").alias("route"))
          .join(bounded_broadcast(names), "id")
          .join(stays(general, imputed), "stay_id"))
    start = offset_from_timestamp(F.col("givenat"), F.col("intime"))
    ev = ev.withColumns({"start": start, "end": start}).where(
        within_stay_window(F.col("start"), F.col("los"), settings.preadm_anteriority_days))
    return ev.select("stay_id", "start", "end", "dose", "dose_unit", "route",
                     F.col("name").alias("original_drugname"))

