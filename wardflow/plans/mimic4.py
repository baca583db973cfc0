"""Extraction from a MIMIC-IV-shaped hospital database.

Each step aligns one source table to its ICU stays: events are timed in
microseconds since ICU admission, kept inside the stay window
(``-12 days < time < length of stay``), decoded through the item dictionary
and restricted to the variables of the registry.  The stay tables give one
outcome row and one demographic row per stay.

Functions taking DataFrames do the work; the ``run_*`` functions read the
tables of a database folder, write their result and return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, Settings
from wardflow.functions.codes import convert_dose, recode_death, recode_sex
from wardflow.functions.keys import namespace_id, row_fingerprint, surrogate_key
from wardflow.functions.text import split_dosage
from wardflow.functions.timeops import offset_from_timestamp, within_stay_window
from wardflow.operators.joins import bounded_broadcast, last_by_position
from wardflow.operators.sampling import shard_stays
from wardflow.sources.registry import load_registry
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

SOURCE = "mimic4"

# Early body-size items: label -> factor to kilograms or centimetres.
WEIGHT_LABELS = {"Admission Weight (Kg)": 1.0, "Daily Weight": 1.0, "Admission Weight (lbs.)": 0.454}
HEIGHT_LABELS = {"Height (cm)": 1.0, "Height": 2.54}
UNMAPPED_DIAGNOSIS = ("needs omopization", -1)


def _valid_number(c):
    return c.isNotNull() & ~F.isnan(c)


def registry_items(items: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Items whose label is exactly a source label of the registry."""
    labels = variable_map.where(F.col("source_label").isNotNull()).select(
        F.col("source_label").alias("label")).distinct()
    return items.select("itemid", "label").join(labels, "label", "left_semi")


def keep_items(events: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``events`` whose ``itemid`` is in ``kept``, with their label."""
    return events.join(bounded_broadcast(kept), "itemid")


def stay_window(stays: DataFrame, key: str) -> DataFrame:
    """Stay key, admission time and length of stay for aligning events."""
    return stays.select(key, "stay_id", "intime", "los") if key != "stay_id" else \
        stays.select("stay_id", "intime", "los")


def stay_labels(stays: DataFrame, admissions: DataFrame, source: str = SOURCE) -> DataFrame:
    """One outcome row per stay that has its admission.

    Hospital mortality is the admission's death flag; unit, origin and
    discharge place are kept as stored.
    """
    adm = admissions.select("hadm_id", "hospital_expire_flag", "admission_location", "discharge_location")
    return stays.join(adm, "hadm_id", "inner").select(
        namespace_id(source, F.col("stay_id")).alias("patient"),
        namespace_id(source, F.col("subject_id")).alias("uniquepid"),
        "hadm_id",
        F.col("los").cast("double").alias("lengthofstay"),
        F.col("hospital_expire_flag").cast("int").alias("mortality"),
        F.col("first_careunit").alias("unit_type"),
        F.col("admission_location").alias("origin"),
        "discharge_location",
        F.lit(None).cast("string").alias("care_site"),
    )


def early_body_size(chart: DataFrame, stays: DataFrame, items: DataFrame,
                    hours: float = DEFAULT.flat_hr_from_adm, strict: bool = False) -> DataFrame:
    """Last early weight (kg) and height (cm) per stay.

    Readings up to ``hours`` after admission count, however early.  At each
    chart time the converted readings are averaged; the latest chart time
    with a value gives the result.
    """
    body_items = items.where(F.col("label").isin(*WEIGHT_LABELS, *HEIGHT_LABELS)).select("itemid", "label")
    ev = keep_items(chart.select("stay_id", "charttime", "itemid", "valuenum")
                    .where(_valid_number(F.col("valuenum"))), body_items).join(
        stays.select("stay_id", "intime"), "stay_id")
    t = offset_from_timestamp(F.col("charttime"), F.col("intime"))
    limit = F.lit(int(hours * MICROS_PER_HOUR))
    ev = ev.where(t < limit if strict else t <= limit)
    label, v = F.col("label"), F.col("valuenum")
    weight = None
    for name, factor in WEIGHT_LABELS.items():
        weight = (F.when if weight is None else weight.when)(label == name, v * factor)
    height = None
    for name, factor in HEIGHT_LABELS.items():
        height = (F.when if height is None else height.when)(label == name, v * factor)
    per_time = ev.groupBy("stay_id", "charttime").agg(F.avg(weight).alias("w"), F.avg(height).alias("h"))
    return per_time.groupBy("stay_id").agg(
        F.max_by("h", F.when(F.col("h").isNotNull(), F.col("charttime"))).alias("height"),
        F.max_by("w", F.when(F.col("w").isNotNull(), F.col("charttime"))).alias("weight"),
    )


def stay_flat(stays: DataFrame, persons: DataFrame, chart: DataFrame, items: DataFrame,
              settings: Settings = DEFAULT, source: str = SOURCE) -> DataFrame:
    """One demographic row per stay: sex, age, early height and weight."""
    body = early_body_size(chart, stays, items, settings.flat_hr_from_adm)
    people = persons.select("subject_id", "gender", "anchor_age")
    return (
        stays.select("stay_id", "subject_id")
        .join(people, "subject_id", "left")
        .join(body, "stay_id", "left")
        .select(
            namespace_id(source, F.col("stay_id")).alias("patient"),
            F.col("gender").alias("sex"),
            F.col("anchor_age").cast("double").alias("age"),
            F.col("height").cast("double"),
            F.col("weight").cast("double"),
        )
    )


def align_events(events: DataFrame, stays: DataFrame, key: str, time_col: str,
                 lookback_days: float) -> DataFrame:
    """Join events to stays on ``key`` and keep those inside the stay window.

    Adds ``stay_id`` (when joining on another key) and ``time``, the
    microseconds since that stay's admission.  A key shared by several stays
    copies the event to each stay whose window holds it.
    """
    win = stay_window(stays, key)
    joined = events.join(win, key, "inner")
    joined = joined.withColumn("time", offset_from_timestamp(F.col(time_col), F.col("intime")))
    return joined.where(within_stay_window(F.col("time"), F.col("los"), lookback_days))


def chart_events(chart: DataFrame, stays: DataFrame, items: DataFrame, variable_map: DataFrame,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Bedside readings of registry variables inside their stay window."""
    kept = registry_items(items, variable_map)
    ev = keep_items(chart.select("stay_id", "charttime", "itemid", "valuenum")
                    .where(_valid_number(F.col("valuenum"))), kept)
    ev = align_events(ev, stays, "stay_id", "charttime", settings.preadm_anteriority_days)
    return ev.select("stay_id", "time", F.col("label").alias("variable"), F.col("valuenum").alias("value"))


def chart_texts(chart: DataFrame, stays: DataFrame, items: DataFrame, variable_map: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Bedside readings of the registry's textual variables, as stored; blank ones are left out."""
    textual = variable_map.where("is_numeric = 0")
    ev = keep_items(chart.select("stay_id", "charttime", "itemid", F.col("value").alias("text"))
                    .where(F.col("value").rlike(r"\S")), registry_items(items, textual))
    ev = align_events(ev, stays, "stay_id", "charttime", settings.preadm_anteriority_days)
    names = textual.select(F.col("source_label").alias("label"), F.col("blended").alias("variable")).distinct()
    return ev.join(bounded_broadcast(names), "label").select(
        namespace_id(SOURCE, F.col("stay_id")).alias("patient"), "time", "variable", "text")


def lab_events(labs: DataFrame, stays: DataFrame, items: DataFrame, variable_map: DataFrame,
               settings: Settings = DEFAULT) -> DataFrame:
    """Admission-level lab results copied to every stay whose window holds them."""
    kept = registry_items(items, variable_map)
    ev = keep_items(labs.select("hadm_id", "charttime", "itemid", "valuenum")
                    .where(F.col("hadm_id").isNotNull() & _valid_number(F.col("valuenum"))), kept)
    ev = align_events(ev, stays, "hadm_id", "charttime", settings.preadm_anteriority_days)
    return ev.select("stay_id", "time", F.col("label").alias("variable"), F.col("valuenum").alias("value"))


def output_events(outputs: DataFrame, stays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Admission-level outputs in millilitres, copied to every stay whose window holds them."""
    ev = outputs.select("outputevent_id", "hadm_id", "charttime", "label", "value").where(
        F.col("hadm_id").isNotNull() & _valid_number(F.col("value")))
    ev = align_events(ev, stays, "hadm_id", "charttime", settings.preadm_anteriority_days)
    return ev.select("outputevent_id", "stay_id", "time", F.col("label").alias("variable"), "value")


def fluid_balance(inputs: DataFrame, outputs: DataFrame, stays: DataFrame, items: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Millilitres given and put out per stay and day since ICU admission.

    A fluid counts on the day it starts; repeated orders and outputs count once.
    """
    given = drug_inputs(inputs.dropDuplicates(["orderid"]), stays, items, settings).where(
        (F.col("dose_unit") == "mL") & _valid_number(F.col("dose"))).select(
        "stay_id", F.col("start").alias("time"), F.col("dose").alias("intake"), F.lit(0.0).alias("output"))
    put_out = output_events(outputs, stays, settings).dropDuplicates(["stay_id", "outputevent_id"]).select(
        "stay_id", "time", F.lit(0.0).alias("intake"), F.col("value").alias("output"))
    day = F.floor(F.col("time") / F.lit(MICROS_PER_DAY)).cast("long")
    days = given.unionByName(put_out).where("time >= 0").groupBy("stay_id", day.alias("day")).agg(
        F.sum("intake").alias("intake_ml"), F.sum("output").alias("output_ml"))
    return days.withColumn("balance_ml", F.col("intake_ml") - F.col("output_ml"))


def drug_inputs(inputs: DataFrame, stays: DataFrame, items: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Timed administrations as exposure intervals with doses in common units.

    A missing end is the start; intervals must start inside the stay window
    and not end before they start.  The end is not capped.
    """
    ev = (
        inputs.select("stay_id", "starttime", "endtime", "itemid", "amount", "amountuom")
        .join(bounded_broadcast(items.select("itemid", "label")), "itemid")
        .join(stays.select("stay_id", "intime", "los"), "stay_id")
    )
    start = offset_from_timestamp(F.col("starttime"), F.col("intime"))
    end = offset_from_timestamp(F.coalesce(F.col("endtime"), F.col("starttime")), F.col("intime"))
    ev = ev.withColumns({"start": start, "end": end}).where(
        within_stay_window(F.col("start"), F.col("los"), settings.preadm_anteriority_days)
        & (F.col("start") <= F.col("end")))
    dose, unit = convert_dose(F.col("amount"), F.col("amountuom"))
    return ev.select(
        "stay_id", "start", "end", dose.alias("dose"), unit.alias("dose_unit"),
        F.lit(None).cast("string").alias("route"), F.col("label").alias("original_drugname"),
    )


def med_orders(orders: DataFrame, stays: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Free-text orders, timed in minutes from admission, as exposure intervals."""
    ev = orders.join(stays.select("stay_id", "los"), "stay_id", "inner")
    start = F.col("drugstartoffset").cast("long") * F.lit(MICROS_PER_MINUTE)
    end = F.coalesce(F.col("drugstopoffset"), F.col("drugstartoffset")).cast("long") * F.lit(MICROS_PER_MINUTE)
    ev = ev.withColumns({"start": start, "end": end}).where(
        within_stay_window(F.col("start"), F.col("los"), settings.preadm_anteriority_days)
        & (F.col("start") <= F.col("end")))
    dose, unit = split_dosage(F.col("dosage"))
    return ev.select(
        "medicationid", "stay_id", "start", "end", dose.alias("dose"), unit.alias("dose_unit"),
        F.col("routeadmin").alias("route"), F.col("drugname").alias("original_drugname"),
    )


def diagnosis_lookup(code_map: DataFrame) -> DataFrame:
    """Diagnosis key to name and concept; a repeated key takes its last row."""
    rows = code_map.where(F.col("kind") == "diagnosis")
    return last_by_position(rows, "source_label", ["target", "concept_id"])


def diagnoses(codes: DataFrame, stays: DataFrame, code_map: DataFrame, source: str = SOURCE) -> DataFrame:
    """Coded diagnoses given to every stay of their admission, dated at ICU discharge."""
    look = diagnosis_lookup(code_map).select(
        F.col("source_label").alias("__key"), F.col("target").alias("__name"), F.col("concept_id").alias("__cid"))
    ev = codes.select("hadm_id", "icd_code", "icd_version").join(
        stays.select("hadm_id", "stay_id", "subject_id", "intime", "outtime"), "hadm_id")
    ev = ev.withColumn("diagnosis_source_value",
                       F.concat(F.col("icd_version").cast("string"), F.lit("_"), F.col("icd_code")))
    ev = ev.join(bounded_broadcast(look), F.col("diagnosis_source_value") == F.col("__key"), "left")
    return ev.select(
        namespace_id(source, F.col("stay_id")).alias("patient"),
        namespace_id(source, F.col("subject_id")).alias("uniquepid"),
        F.coalesce(F.col("__name"), F.lit(UNMAPPED_DIAGNOSIS[0])).alias("diagnosis_name"),
        F.coalesce(F.col("__cid"), F.lit(UNMAPPED_DIAGNOSIS[1])).cast("long").alias("diagnosis_concept_id"),
        offset_from_timestamp(F.col("outtime"), F.col("intime")).alias("diagnosis_start"),
        "diagnosis_source_value",
    )


# ---------------------------------------------------------------- jobs


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def build_stay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per ICU stay of the database."""
    return stay_labels(_t(spark, data_dir, "stays"), _t(spark, data_dir, "admissions"))


def build_stay_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One demographic row per ICU stay of the database."""
    return stay_flat(_t(spark, data_dir, "stays"), _t(spark, data_dir, "persons"),
                     _t(spark, data_dir, "chart_readings"), _t(spark, data_dir, "item_dictionary"))


def build_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedside readings of registry variables, timed from ICU admission, inside the stay window."""
    return chart_events(_t(spark, data_dir, "chart_readings"), _t(spark, data_dir, "stays"),
                        _t(spark, data_dir, "item_dictionary"), _t(spark, data_dir, "variable_map"))


def build_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results copied to every stay of their admission whose window holds them."""
    return lab_events(_t(spark, data_dir, "lab_readings"), _t(spark, data_dir, "stays"),
                      _t(spark, data_dir, "item_dictionary"), _t(spark, data_dir, "variable_map"))


def build_drug_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed drug administrations as exposure intervals with doses in common units."""
    return drug_inputs(_t(spark, data_dir, "drug_inputs"), _t(spark, data_dir, "stays"),
                       _t(spark, data_dir, "item_dictionary"))


def build_med_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text medication orders as exposure intervals with parsed dose, unit and route."""
    return med_orders(_t(spark, data_dir, "med_orders"), _t(spark, data_dir, "stays"))


def build_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded diagnoses of every stay, mapped to shared names and concepts."""
    return diagnoses(_t(spark, data_dir, "diagnosis_codes"), _t(spark, data_dir, "stays"),
                     _t(spark, data_dir, "code_map"))


def run_extract_stay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stay table of the source."""
    return materialize(spark, build_stay_labels(spark, data_dir), "stay_labels")


def run_extract_stay_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the flat (demographic) table of the source."""
    return materialize(spark, build_stay_flat(spark, data_dir), "stay_flat")


def run_extract_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the long bedside measurement table of the source."""
    return materialize(spark, build_chart_events(spark, data_dir), "chart_events")


def run_extract_lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the long lab table of the source."""
    return materialize(spark, build_lab_events(spark, data_dir), "lab_events")


def run_extract_drug_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the timed medication table of the source."""
    return materialize(spark, build_drug_inputs(spark, data_dir), "drug_inputs")


def run_extract_med_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the order medication table."""
    return materialize(spark, build_med_orders(spark, data_dir), "med_orders")


def run_extract_output_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the long output table of the source."""
    return materialize(spark, output_events(_t(spark, data_dir, "output_events"), _t(spark, data_dir, "stays")),
                       "output_events")


def build_fluid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fluid balance of every ICU stay."""
    return fluid_balance(*[_t(spark, data_dir, n) for n in ("drug_inputs", "output_events", "stays", "item_dictionary")])


def run_extract_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay diagnoses with shared names and concepts."""
    return build_diagnoses(spark, data_dir)


# ------------------------------------- the same queries in DuckDB SQL, for tests

_WINDOW = "{t} > -12 * 86400000000 AND {t} < s.los * 86400000000.0"
_REGISTRY_LABEL = "i.label IN (SELECT source_label FROM variable_map WHERE source_label IS NOT NULL)"

STAY_LABELS_SQL = """
SELECT 'mimic4-' || s.stay_id AS patient, 'mimic4-' || s.subject_id AS uniquepid, s.hadm_id,
       s.los AS lengthofstay, a.hospital_expire_flag::INTEGER AS mortality,
       s.first_careunit AS unit_type, a.admission_location AS origin,
       a.discharge_location, NULL::VARCHAR AS care_site
FROM stays s JOIN admissions a ON s.hadm_id = a.hadm_id
"""

OUTPUT_EVENTS_SQL = """
SELECT o.outputevent_id, s.stay_id, epoch_us(o.charttime) - epoch_us(s.intime) AS time, o.label AS variable, o.value
FROM output_events o JOIN stays s ON o.hadm_id = s.hadm_id
WHERE o.value IS NOT NULL AND NOT isnan(o.value)
  AND epoch_us(o.charttime) - epoch_us(s.intime) > -12 * 86400000000
  AND epoch_us(o.charttime) - epoch_us(s.intime) < s.los * 86400000000.0
"""

FLUID_BALANCE_SQL = f"""
WITH given AS (
  SELECT DISTINCT ON (d.orderid) d.stay_id, epoch_us(d.starttime) - epoch_us(s.intime) AS time,
    d.amount * CASE d.amountuom WHEN 'L' THEN 1000.0 WHEN 'uL' THEN 0.001 ELSE 1.0 END AS ml_in, 0.0::DOUBLE AS ml_out
  FROM drug_inputs d JOIN stays s ON d.stay_id = s.stay_id JOIN item_dictionary i ON d.itemid = i.itemid
  WHERE d.amountuom IN ('L', 'mL', 'ml', 'cc', 'uL') AND d.amount IS NOT NULL AND NOT isnan(d.amount)
    AND coalesce(d.endtime, d.starttime) >= d.starttime
    AND epoch_us(d.starttime) - epoch_us(s.intime) < s.los * 86400000000.0
), put_out AS (
  SELECT DISTINCT ON (stay_id, outputevent_id) stay_id, time, 0.0::DOUBLE AS ml_in, value AS ml_out
  FROM ({OUTPUT_EVENTS_SQL})
)
SELECT stay_id, (time // 86400000000)::BIGINT AS day, sum(ml_in) AS intake_ml, sum(ml_out) AS output_ml,
       sum(ml_in) - sum(ml_out) AS balance_ml
FROM (FROM given UNION ALL FROM put_out) WHERE time >= 0 GROUP BY 1, 2
"""

STAY_FLAT_SQL = """
WITH body AS (
  SELECT c.stay_id, c.charttime,
    CASE WHEN i.label IN ('Admission Weight (Kg)', 'Daily Weight') THEN c.valuenum
         WHEN i.label = 'Admission Weight (lbs.)' THEN c.valuenum * 0.454 END AS w,
    CASE WHEN i.label = 'Height (cm)' THEN c.valuenum
         WHEN i.label = 'Height' THEN c.valuenum * 2.54 END AS h
  FROM chart_readings c JOIN stays s ON c.stay_id = s.stay_id JOIN item_dictionary i ON c.itemid = i.itemid
  WHERE c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
    AND epoch_us(c.charttime) - epoch_us(s.intime) <= 5 * 3600000000
), per_t AS (
  SELECT stay_id, charttime, avg(w) AS w, avg(h) AS h FROM body GROUP BY 1, 2
), last_v AS (
  SELECT stay_id, arg_max(w, charttime) FILTER (WHERE w IS NOT NULL) AS w,
         arg_max(h, charttime) FILTER (WHERE h IS NOT NULL) AS h
  FROM per_t GROUP BY 1
)
SELECT 'mimic4-' || s.stay_id AS patient, p.gender AS sex, p.anchor_age::DOUBLE AS age,
       l.h AS height, l.w AS weight
FROM stays s LEFT JOIN persons p ON s.subject_id = p.subject_id LEFT JOIN last_v l ON s.stay_id = l.stay_id
"""

CHART_EVENTS_SQL = f"""
SELECT c.stay_id, epoch_us(c.charttime) - epoch_us(s.intime) AS time, i.label AS variable, c.valuenum AS value
FROM chart_readings c JOIN stays s ON c.stay_id = s.stay_id JOIN item_dictionary i ON c.itemid = i.itemid
WHERE {_REGISTRY_LABEL} AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
  AND {_WINDOW.format(t="epoch_us(c.charttime) - epoch_us(s.intime)")}
"""

LAB_EVENTS_SQL = f"""
SELECT s.stay_id, epoch_us(l.charttime) - epoch_us(s.intime) AS time, i.label AS variable, l.valuenum AS value
FROM lab_readings l JOIN stays s ON l.hadm_id = s.hadm_id JOIN item_dictionary i ON l.itemid = i.itemid
WHERE {_REGISTRY_LABEL} AND l.valuenum IS NOT NULL AND NOT isnan(l.valuenum)
  AND {_WINDOW.format(t="epoch_us(l.charttime) - epoch_us(s.intime)")}
"""

DRUG_INPUTS_SQL = f"""
WITH e AS (
  SELECT d.stay_id, epoch_us(d.starttime) - epoch_us(s.intime) AS start,
         epoch_us(coalesce(d.endtime, d.starttime)) - epoch_us(s.intime) AS "end",
         d.amount, d.amountuom, i.label, s.los
  FROM drug_inputs d JOIN stays s ON d.stay_id = s.stay_id JOIN item_dictionary i ON d.itemid = i.itemid
)
SELECT stay_id, start, "end",
  CASE WHEN amountuom IN ('gm', 'grams', 'L') THEN amount * 1000.0
       WHEN amountuom IN ('mcg', 'uL') THEN amount * 0.001
       WHEN amountuom IN ('mL', 'ml', 'cc', 'mEq', 'mEq.', 'mEQ') THEN amount * 1.0
       ELSE amount END AS dose,
  CASE WHEN amountuom IN ('gm', 'grams', 'mcg') THEN 'mg'
       WHEN amountuom IN ('L', 'mL', 'ml', 'cc', 'uL') THEN 'mL'
       WHEN amountuom IN ('mEq', 'mEq.', 'mEQ') THEN '10*-3.eq'
       ELSE amountuom END AS dose_unit,
  NULL::VARCHAR AS route, label AS original_drugname
FROM e s WHERE {_WINDOW.format(t="start")} AND start <= "end"
"""

MED_ORDERS_SQL = f"""
WITH e AS (
  SELECT m.*, m.drugstartoffset * 60000000 AS start,
         coalesce(m.drugstopoffset, m.drugstartoffset) * 60000000 AS "end",
         string_split(m.dosage, ' ') AS tok, s.los
  FROM med_orders m JOIN stays s ON m.stay_id = s.stay_id
)
SELECT medicationid, stay_id, start, "end",
  TRY_CAST(replace(tok[1], ',', '') AS DOUBLE) AS dose,
  CASE WHEN NOT regexp_full_match(tok[2], '[+-]?[0-9]+') THEN tok[2] END AS dose_unit,
  routeadmin AS route, drugname AS original_drugname
FROM e s WHERE {_WINDOW.format(t="start")} AND start <= "end"
"""

DIAGNOSES_SQL = """
WITH look AS (
  SELECT source_label, arg_max(target, pos) AS target, arg_max(concept_id, pos) AS concept_id
  FROM code_map WHERE kind = 'diagnosis' GROUP BY 1
)
SELECT 'mimic4-' || s.stay_id AS patient, 'mimic4-' || s.subject_id AS uniquepid,
       coalesce(l.target, 'needs omopization') AS diagnosis_name,
       coalesce(l.concept_id, -1) AS diagnosis_concept_id,
       epoch_us(s.outtime) - epoch_us(s.intime) AS diagnosis_start,
       d.icd_version || '_' || d.icd_code AS diagnosis_source_value
FROM diagnosis_codes d JOIN stays s ON d.hadm_id = s.hadm_id
LEFT JOIN look l ON l.source_label = d.icd_version || '_' || d.icd_code
"""


# ------------------------------------------------------- keys and codes


def recode_flags(persons: DataFrame, admissions: DataFrame) -> DataFrame:
    """Each admission with its person's sex code and whether the patient died."""
    sex = persons.select("subject_id", recode_sex(F.col("gender")).alias("sex"))
    adm = admissions.select("hadm_id", "subject_id", "discharge_location")
    out = adm.join(sex, "subject_id", "left")
    return out.select("hadm_id", "subject_id", F.coalesce(F.col("sex"), F.lit(0.5)).alias("sex"),
                      recode_death(F.col("discharge_location"), ("DIED",)).alias("died"))


def build_recode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and death of every admission recoded as numbers."""
    return recode_flags(_t(spark, data_dir, "persons"), _t(spark, data_dir, "admissions"))


def build_stay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's visit surrogate id, from its namespaced key."""
    stays = _t(spark, data_dir, "stays")
    return stays.select("stay_id", surrogate_key(2, namespace_id(SOURCE, F.col("stay_id"))).alias("id"))


def build_chart_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 63-bit fingerprint of every chart row over all its columns."""
    chart = _t(spark, data_dir, "chart_readings")
    return chart.select("stay_id", "charttime", "itemid",
                        row_fingerprint(*[F.col(c) for c in chart.columns]).alias("fp"))


def build_shard_stays(spark: SparkSession, data_dir: str, n_shards: int = DEFAULT.n_shards) -> DataFrame:
    """Each stay's stable shard number."""
    return shard_stays(_t(spark, data_dir, "stays"), n_shards)


def run_load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and expand the variable registry."""
    return load_registry(_t(spark, data_dir, "variable_map"))


RECODE_FLAGS_SQL = """
SELECT a.hadm_id, a.subject_id,
       CASE WHEN p.gender = 'M' THEN 1.0 WHEN p.gender = 'F' THEN 0.0 ELSE 0.5 END AS sex,
       CASE WHEN a.discharge_location = 'DIED' THEN 1 ELSE 0 END AS died
FROM admissions a LEFT JOIN persons p ON a.subject_id = p.subject_id
"""

STAY_IDS_SQL = """
SELECT stay_id, ('2' || (((('0x' || substr(md5('mimic4-' || stay_id), 1, 16))::UBIGINT::HUGEINT % 1000000000000)
   * 73709551616 + ('0x' || substr(md5('mimic4-' || stay_id), 17, 16))::UBIGINT::HUGEINT) % 1000000000000)::VARCHAR)::BIGINT AS id
FROM stays
"""

LOAD_REGISTRY_SQL = """
SELECT blended AS variable, source_label AS label, agg_method AS agg, is_numeric = 1 AS numeric,
       user_min AS lo, user_max AS hi, concept_id, unit_concept_id
FROM variable_map WHERE source_label IS NOT NULL
UNION ALL
SELECT blended, NULL, any_value(agg_method), any_value(is_numeric) = 1, any_value(user_min), any_value(user_max),
       any_value(concept_id), any_value(unit_concept_id)
FROM variable_map WHERE source_label IS NULL GROUP BY blended
"""
