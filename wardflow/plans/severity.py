"""Daily organ-failure scores of ICU stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import MICROS_PER_DAY, MICROS_PER_MINUTE
from wardflow.functions.keys import namespace_id
from wardflow.operators.fill import forward_fill
from wardflow.operators.joins import bounded_broadcast
from wardflow.operators.reshape import merge_wide
from wardflow.operators.tasks import task_count
from wardflow.plans import drugs, harmonize, mimic4, panel
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

COMA_PARTS = panel.GCS_PARTS
PRESSURES = ("invasive_mean_blood_pressure", "noninvasive_mean_blood_pressure")
MEASURES = ("PaO2", "FiO2", "PEEP", "platelets", "bilirubine", "creatinine", *COMA_PARTS, *PRESSURES)
VASOPRESSORS = ("norepinephrine", "epinephrine")
# Each score is the number of limits that the worst value of a day passes.
RESPIRATION_BELOW = (400, 300, 200, 100)
PLATELETS_BELOW = (150, 100, 50, 20)
COMA_BELOW = (15, 13, 10, 6)
BILIRUBIN_FROM = (20, 33, 102, 205)
CREATININE_FROM = (110, 171, 300, 441)
SCORES = ("respiration", "coagulation", "liver", "nervous", "renal", "circulation")


def _passed(value: Column, limits: tuple, below: bool) -> Column:
    """The number of limits that a value is below, or reaches; NULL without a value."""
    return sum(((value < x) if below else (value >= x)).cast("int") for x in limits)


def _day(time: str) -> Column:
    return F.floor(F.col(time) / F.lit(MICROS_PER_DAY)).cast("long")


def worst_readings(wide: DataFrame, tasks: int | None = None) -> DataFrame:
    """The day's worst value of each organ's measure, from one row per stay and instant.

    Oxygen in the blood is set against the latest setting of inspired oxygen,
    and a coma score adds up the latest of its three parts.  These are looked
    up by ``tasks`` tasks, if given.
    """
    latest = {c: f"latest_{c}" for c in ("FiO2", *COMA_PARTS)}
    rows = wide.where("time >= 0").withColumns({new: F.col(c) for c, new in latest.items()})
    rows = forward_fill(rows, list(latest.values()), block=_day("time"), tasks=tasks)
    coma = sum(F.col(latest[c]) for c in COMA_PARTS)
    return rows.groupBy("patient", _day("time").alias("day")).agg(
        F.min(100 * F.col("PaO2") / F.col(latest["FiO2"])).alias("oxygenation"), (F.count("PEEP") > 0).alias("ventilated"),
        F.min("platelets").alias("platelets"), F.max("bilirubine").alias("bilirubin"),
        F.min(F.when(F.coalesce(*COMA_PARTS).isNotNull(), coma)).alias("coma"), F.max("creatinine").alias("creatinine"),
        F.min(F.least(*PRESSURES)).alias("pressure"))


def daily_urine(outputs: DataFrame, los: DataFrame) -> DataFrame:
    """Millilitres of urine by catheter on each day that lies wholly within the stay; copied rows count once."""
    rows = outputs.where("variable = 'Foley' and time >= 0").dropDuplicates(["stay_id", "outputevent_id"])
    days = rows.groupBy("stay_id", _day("time").alias("day")).agg(F.sum("value").alias("urine"))
    return days.join(los, "stay_id").where(F.col("day") + 1 <= F.col("los")).select(
        namespace_id(mimic4.SOURCE, F.col("stay_id")).alias("patient"), "day", "urine")


def daily_vasopressors(inputs: DataFrame, dmap: DataFrame, weights: DataFrame, los: DataFrame) -> DataFrame:
    """Days on which a vasopressor runs, with its highest known rate in micrograms per kilogram and minute."""
    labels = dmap.where(F.col("source").eqNullSafe("inputs") & F.col("ingredient").isin(*VASOPRESSORS)).select(
        F.col("label").alias("original_drugname")).distinct()
    minutes = (F.col("end") - F.col("start")) / F.lit(MICROS_PER_MINUTE)
    rate = F.when((F.col("dose_unit") == "mg") & (minutes > 0) & (F.col("weight") > 0), F.col("dose") * 1000 / F.col("weight") / minutes)
    given = inputs.join(bounded_broadcast(labels), "original_drugname").join(los, "stay_id").withColumn(
        "patient", namespace_id(mimic4.SOURCE, F.col("stay_id"))).join(weights, "patient", "left")
    first, last = F.greatest(_day("start"), F.lit(0)), F.least(_day("end"), (F.ceil("los") - 1).cast("long"))
    return given.withColumns({"rate": rate, "first": first, "last": last}).where("first <= last").select(
        "patient", F.explode(F.sequence("first", "last")).alias("day"), "rate").groupBy("patient", "day").agg(
        F.max("rate").alias("rate"), F.lit(True).alias("supported"))


def organ_failure_scores(readings: DataFrame, urine: DataFrame, vasopressors: DataFrame) -> DataFrame:
    """One row per stay and day with any score: 0 (well) to 4 for six organs, and their sum."""
    days = merge_wide(merge_wide(readings, urine, ["patient", "day"]), vasopressors, ["patient", "day"])
    lungs = _passed(F.col("oxygenation"), RESPIRATION_BELOW, below=True)
    scores = {
        "respiration": F.when(F.col("ventilated"), lungs).otherwise(F.least(lungs, F.when(lungs.isNotNull(), 2))),
        "coagulation": _passed(F.col("platelets"), PLATELETS_BELOW, below=True),
        "liver": _passed(F.col("bilirubin"), BILIRUBIN_FROM, below=False),
        "nervous": _passed(F.col("coma"), COMA_BELOW, below=True),
        "renal": F.greatest(_passed(F.col("creatinine"), CREATININE_FROM, below=False),
                            F.when(F.col("urine") < 200, 4).when(F.col("urine") < 500, 3).when(F.col("urine") >= 500, 0)),
        "circulation": F.when(F.col("rate") > 0.1, 4).when(F.col("supported"), 3).otherwise((F.col("pressure") < 70).cast("int")),
    }
    scored = days.select("patient", "day", *[s.cast("int").alias(n) for n, s in scores.items()])
    return scored.where(F.coalesce(*SCORES).isNotNull()).withColumn("total", sum(F.coalesce(F.col(n), F.lit(0)) for n in SCORES))


def build_organ_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from harmonized readings, catheter output and vasopressors."""
    los = read_table(spark, data_dir, "stays", ["stay_id", "los"]).where("los is not null")
    # Most instants have only readings that no score uses.
    wide = panel.build_format_wide(spark, data_dir).select("patient", "time", *MEASURES).where(F.coalesce(*MEASURES).isNotNull())
    scored = materialize(spark, wide, "scored_readings")
    weights = mimic4.build_stay_flat(spark, data_dir).select("patient", "weight")
    return organ_failure_scores(
        worst_readings(scored, task_count(scored)), daily_urine(mimic4.run_extract_output_events(spark, data_dir), los),
        daily_vasopressors(mimic4.build_drug_inputs(spark, data_dir), drugs.run_build_drug_map(spark, data_dir), weights, los))


ORGAN_FAILURE_SQL = f"""
WITH b AS (SELECT blended AS variable, max(user_min) AS lo, max(user_max) AS hi FROM variable_map GROUP BY 1),
i AS (
  SELECT patient, time, variable, floor(time / 86400000000)::BIGINT AS day,
    CASE WHEN avg(value) < any_value(lo) THEN any_value(lo) WHEN avg(value) > any_value(hi) THEN any_value(hi) ELSE avg(value) END AS v
  FROM ({harmonize.HARMONIZED_MEASUREMENTS_SQL}) JOIN b USING (variable) WHERE time >= 0 GROUP BY ALL
),
oxygen AS (
  SELECT p.patient, p.day, min(100 * p.v / f.v) AS ratio
  FROM (SELECT * FROM i WHERE variable = 'PaO2') p ASOF JOIN (SELECT * FROM i WHERE variable = 'FiO2') f
    ON p.patient = f.patient AND p.time >= f.time GROUP BY ALL
),
coma AS (
  SELECT t.patient, t.day, min(e.v + m.v + s.v) AS coma
  FROM (SELECT DISTINCT patient, time, day FROM i WHERE variable LIKE 'glasgow_coma_score\\__%' ESCAPE '\\') t
  ASOF JOIN (SELECT * FROM i WHERE variable = 'glasgow_coma_score_eye') e ON t.patient = e.patient AND t.time >= e.time
  ASOF JOIN (SELECT * FROM i WHERE variable = 'glasgow_coma_score_motor') m ON t.patient = m.patient AND t.time >= m.time
  ASOF JOIN (SELECT * FROM i WHERE variable = 'glasgow_coma_score_verbal') s ON t.patient = s.patient AND t.time >= s.time
  GROUP BY ALL
),
d AS (
  SELECT patient, day, count(*) FILTER (variable = 'PEEP') AS n_peep, min(v) FILTER (variable = 'platelets') AS platelets,
    max(v) FILTER (variable = 'bilirubine') AS bilirubin, max(v) FILTER (variable = 'creatinine') AS creatinine,
    min(v) FILTER (variable IN {PRESSURES}) AS pressure
  FROM i GROUP BY ALL
),
urine AS (
  SELECT 'mimic4-' || stay_id AS patient, day, sum(value) AS urine FROM (
    SELECT DISTINCT stay_id, outputevent_id, value, floor(time / 86400000000)::BIGINT AS day
    FROM ({mimic4.OUTPUT_EVENTS_SQL}) WHERE variable = 'Foley' AND time >= 0) JOIN stays USING (stay_id)
  WHERE day + 1 <= los GROUP BY ALL
),
pressor AS (
  SELECT 'mimic4-' || x.stay_id AS patient, k.day,
    coalesce(max(CASE WHEN dose_unit = 'mg' AND "end" > start AND w.weight > 0
                 THEN dose * 1000 / w.weight / (("end" - start) / 60000000) END) > 0.1, false) AS fast
  FROM ({mimic4.DRUG_INPUTS_SQL}) x JOIN stays s USING (stay_id)
  JOIN (SELECT DISTINCT label FROM ({drugs.DRUG_MAP_SQL}) WHERE source = 'inputs' AND ingredient IN {VASOPRESSORS}) l
    ON l.label = x.original_drugname
  LEFT JOIN ({mimic4.STAY_FLAT_SQL}) w ON w.patient = 'mimic4-' || x.stay_id
  JOIN (SELECT unnest(range(0, 2000)) AS day) k
    ON k.day < s.los AND start < (k.day + 1) * 86400000000 AND "end" >= k.day * 86400000000
  GROUP BY ALL
),
s AS (
  SELECT patient, day,
    CASE WHEN ratio IS NOT NULL THEN least(CASE WHEN n_peep > 0 THEN 4 ELSE 2 END,
      CASE WHEN ratio < 100 THEN 4 WHEN ratio < 200 THEN 3 WHEN ratio < 300 THEN 2 WHEN ratio < 400 THEN 1 ELSE 0 END) END AS respiration,
    CASE WHEN platelets < 20 THEN 4 WHEN platelets < 50 THEN 3 WHEN platelets < 100 THEN 2 WHEN platelets < 150 THEN 1 WHEN platelets >= 150 THEN 0 END AS coagulation,
    CASE WHEN bilirubin >= 205 THEN 4 WHEN bilirubin >= 102 THEN 3 WHEN bilirubin >= 33 THEN 2 WHEN bilirubin >= 20 THEN 1 WHEN bilirubin < 20 THEN 0 END AS liver,
    CASE WHEN coma < 6 THEN 4 WHEN coma < 10 THEN 3 WHEN coma < 13 THEN 2 WHEN coma < 15 THEN 1 WHEN coma >= 15 THEN 0 END AS nervous,
    greatest(CASE WHEN creatinine >= 441 THEN 4 WHEN creatinine >= 300 THEN 3 WHEN creatinine >= 171 THEN 2 WHEN creatinine >= 110 THEN 1 WHEN creatinine < 110 THEN 0 END,
      CASE WHEN urine < 200 THEN 4 WHEN urine < 500 THEN 3 WHEN urine >= 500 THEN 0 END) AS renal,
    CASE WHEN fast THEN 4 WHEN fast IS NOT NULL THEN 3 WHEN pressure < 70 THEN 1 WHEN pressure >= 70 THEN 0 END AS circulation
  FROM d FULL JOIN oxygen USING (patient, day) FULL JOIN coma USING (patient, day)
  FULL JOIN urine USING (patient, day) FULL JOIN pressor USING (patient, day)
)
SELECT *, coalesce(respiration, 0) + coalesce(coagulation, 0) + coalesce(liver, 0) + coalesce(nervous, 0) + coalesce(renal, 0)
  + coalesce(circulation, 0) AS total
FROM s WHERE coalesce(respiration, coagulation, liver, nervous, renal, circulation) IS NOT NULL
"""
