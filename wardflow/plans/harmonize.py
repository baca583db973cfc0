"""Harmonization: canonical variables and units, and the pooled stay table.

Extracted readings get their canonical registry name and common units and a
namespaced stay key, and exact repeats are removed (one shuffle).  Stay
outcomes and demographics of every source are pooled into one table with
shared categories and robustly clipped age, height and weight.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import DEFAULT, Settings
from wardflow.functions.codes import clamp, convert_measurement, recode_sex
from wardflow.functions.keys import namespace_id
from wardflow.operators.audit import null_audit
from wardflow.operators.joins import bounded_broadcast, last_by_position
from wardflow.operators.quantiles import fit_quantiles, median_impute
from wardflow.operators.sampling import stratified_sample
from wardflow.operators.tasks import deal, task_count
from wardflow.plans import mimic4
from wardflow.sources.sinks import materialize, write_parquet
from wardflow.sources.tables import read_table
from wardflow.session import run_dir

SOURCE = mimic4.SOURCE
# Sources in the United States (for the ``from_US`` flag).
US_SOURCES = ("mimic3", "mimic4", "eicu")
# Stay attributes mapped to shared categories, with their code-map kind.
CATEGORY_KINDS = {"origin": "origin", "discharge_location": "discharge", "unit_type": "unit_type"}
POOLED_COLUMNS = [
    "patient", "source_dataset", "original_uniquepid", "uniquepid", "care_site", "unit_type",
    "discharge_location", "origin", "sex", "age", "height", "weight", "raw_age", "raw_height",
    "raw_weight", "lengthofstay", "mortality", "from_US",
]
FLAT_COLUMNS = ["patient", "age", "sex", "height", "weight", "from_US", "source_dataset"]
REQUIRED_POOLED = ("patient", "source_dataset", "uniquepid")


def source_of(patient) -> "F.Column":
    """The source name at the front of a namespaced key."""
    return F.substring_index(patient, "-", 1)


def canonical_names(variable_map: DataFrame) -> DataFrame:
    """``label -> variable`` for every labelled registry row."""
    return variable_map.where(F.col("source_label").isNotNull()).select(
        F.col("source_label").alias("__label"), F.col("blended").alias("__variable")).distinct()


def canonical_readings(long_events: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Readings of registry variables under their canonical names, values as recorded."""
    names = canonical_names(variable_map)
    ev = long_events.join(bounded_broadcast(names), F.col("variable") == F.col("__label"))
    return ev.select("stay_id", "time", F.col("__variable").alias("variable"), "value")


def harmonize_measurements(long_events: DataFrame, variable_map: DataFrame, source: str = SOURCE,
                           tasks: int | None = None) -> DataFrame:
    """Canonical names, common units by the rules of ``source``, namespaced stay key, exact repeats removed.

    Rows are shuffled by stay and time, to ``tasks`` tasks if given.  Pivots and
    aggregations by instant use the same partitioning, and one stay's readings
    spread over many tasks.
    """
    return deal(canonical_readings(long_events, variable_map).select(
        namespace_id(source, F.col("stay_id")).alias("patient"),
        "time",
        "variable",
        convert_measurement(source, F.col("variable"), F.col("value")).alias("value"),
    ), tasks, "patient", "time").distinct()


def category_lookup(code_map: DataFrame, kind: str) -> DataFrame:
    """Label -> shared category of one kind; a label listed twice takes its last row."""
    rows = code_map.where(F.col("kind") == kind)
    return last_by_position(rows, "source_label", ["target"])


def map_category(df: DataFrame, col: str, table: DataFrame) -> DataFrame:
    """Replace ``col`` by its shared category: NULL is 'unknown', unlisted is NULL."""
    t = table.select(F.col("source_label").alias(f"__l_{col}"), F.col("target").alias(f"__c_{col}"))
    out = df.join(bounded_broadcast(t), df[col] == F.col(f"__l_{col}"), "left")
    value = F.when(F.col(col).isNull(), F.lit("unknown")).otherwise(F.col(f"__c_{col}"))
    return out.withColumn(col, value).drop(f"__l_{col}", f"__c_{col}")


def clip_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clamp each column to ``[m - 4 (m - lo), m + 4 (hi - m)]`` of its pooled percentiles.

    The three statistics per column come from one exact distributed pass; the
    resulting table has one row per column and is read back to build literal
    bounds.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("attr"), F.col(c).cast("double").alias("v")) for c in cols])).alias("__x")
    ).select("__x.attr", "__x.v")
    stats = {r["attr"]: r for r in fit_quantiles(long, "attr", "v").collect()}
    out = df
    for c in cols:
        s = stats.get(c)
        if s is None:
            continue
        lo = s["m"] - 4 * (s["m"] - s["lo"])
        hi = s["m"] + 4 * (s["hi"] - s["m"])
        out = out.withColumn(c, clamp(F.col(c), F.lit(lo), F.lit(hi)))
    return out


def pool_stays(labels: dict[str, DataFrame], flats: dict[str, DataFrame], code_map: DataFrame,
               settings: Settings = DEFAULT) -> DataFrame:
    """The pooled stay table of all sources.

    ``labels`` and ``flats`` map a source name to its stay table and flat
    table.  Stays keep their row when they have no flat row, and when their
    source has no flat table.
    """
    frames = []
    for name, lab in labels.items():
        if name in flats:
            joined = lab.join(flats[name].select("patient", "sex", "age", "height", "weight"), "patient", "left")
        else:
            joined = lab.withColumns({c: F.lit(None).cast("string") for c in ("sex", "age", "height", "weight")})
        frames.append(joined.select(
            "patient",
            F.lit(name).alias("source_dataset"),
            F.regexp_extract("uniquepid", r"^[^-]*-(.*)$", 1).alias("original_uniquepid"),
            "uniquepid", "care_site", "unit_type", "discharge_location", "origin",
            recode_sex(F.col("sex")).alias("sex"),
            F.col("age").cast("double").alias("raw_age"),
            F.col("height").cast("double").alias("raw_height"),
            F.col("weight").cast("double").alias("raw_weight"),
            F.col("lengthofstay").cast("double"),
            F.col("mortality").cast("int"),
            F.lit(1 if name in US_SOURCES else 0).alias("from_US"),
        ))
    pooled = frames[0]
    for f in frames[1:]:
        pooled = pooled.unionByName(f)
    if settings.apply_lower_los:
        pooled = pooled.where(F.col("lengthofstay") >= F.lit(settings.lower_los_days))
    for col, kind in CATEGORY_KINDS.items():
        pooled = map_category(pooled, col, category_lookup(code_map, kind))
    pooled = pooled.withColumns({"age": F.col("raw_age"), "height": F.col("raw_height"),
                                 "weight": F.col("raw_weight")})
    if settings.flat_fill_median or settings.flat_clip:
        # Statistics are fitted on this table and then applied to it, so it is written once.
        pooled = materialize(pooled.sparkSession, pooled, "recorded_stays")
    if settings.flat_fill_median:
        pooled = median_impute(pooled, ["age", "height", "weight"], ["source_dataset"])
    if settings.flat_clip:
        pooled = clip_columns(pooled, ["age", "height", "weight"])
    return pooled.select(*POOLED_COLUMNS)


def pool_diagnoses(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack mapped diagnoses of all sources, tagged by source."""
    out = None
    for name, df in frames.items():
        tagged = df.select(
            F.lit(name).alias("source_dataset"), "uniquepid", "patient", "diagnosis_name",
            "diagnosis_concept_id", "diagnosis_start", "diagnosis_source_value")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def harmonize_los(labels: DataFrame, unit_days: float = 1.0, upper_los: float = DEFAULT.upper_los_days) -> DataFrame:
    """Length of stay in days, and a copy capped at ``upper_los``."""
    true_los = F.col("lengthofstay").cast("double") * F.lit(unit_days)
    capped = F.when(true_los > F.lit(upper_los), F.lit(upper_los)).otherwise(true_los)
    return labels.select("patient", true_los.alias("true_lengthofstay"), capped.alias("lengthofstay"))


def one_hot_rare(df: DataFrame, cols: list[str], key: str = "patient", min_count: int = 1000) -> DataFrame:
    """One boolean column per frequent level of each column; rare levels become ``misc``.

    Values are text with NULL as the level ``nan``.  Only frequent levels are
    read back to name the columns, with one flag per column for rare ones.
    """
    out = df.select(key, *[F.coalesce(F.col(c).cast("string"), F.lit("nan")).alias(c) for c in cols])
    long = out.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("col"), F.col(c).alias("level")) for c in cols])).alias("__x")).select("__x.*")
    shown = F.when(F.col("count") >= min_count, F.col("level"))
    levels = long.groupBy("col", "level").count().select("col", shown.alias("level")).distinct().collect()
    frequent = {c: sorted(r["level"] for r in levels if r["col"] == c and r["level"] is not None) for c in cols}
    rare = {c: any(r["col"] == c and r["level"] is None for r in levels) for c in cols}
    exprs = []
    for c in cols:
        for level in frequent[c]:
            exprs.append((F.col(c) == F.lit(level)).alias(f"{c}_{level}"))
        if rare[c]:
            exprs.append((~F.col(c).isin(*frequent[c]) if frequent[c] else F.lit(True)).alias(f"{c}_misc"))
    return out.select(key, *exprs)


# ---------------------------------------------------------------- jobs


def build_long_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart and lab readings of the database stacked as ``stay_id, time, variable, value``."""
    return mimic4.build_chart_events(spark, data_dir).unionByName(mimic4.build_lab_events(spark, data_dir))


def reading_tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks for a shuffle of all chart and lab readings."""
    return task_count(*[read_table(spark, data_dir, n) for n in ("chart_readings", "lab_readings")])


def build_harmonized_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with canonical names and units, namespaced stay keys, repeats removed."""
    return harmonize_measurements(build_long_events(spark, data_dir), read_table(spark, data_dir, "variable_map"),
                                  tasks=reading_tasks(spark, data_dir))


def run_harmonize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized long table partitioned by source and return it."""
    df = build_harmonized_measurements(spark, data_dir)
    tagged = df.withColumn("source_dataset", source_of(F.col("patient")))
    return materialize(spark, tagged, "harmonized_measurements", ["source_dataset"]).select(*df.columns)


def build_pooled_stays(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The pooled stay table (outcomes and demographics) of the database."""
    labels = {SOURCE: mimic4.build_stay_labels(spark, data_dir)}
    flats = {SOURCE: mimic4.build_stay_flat(spark, data_dir)}
    return pool_stays(labels, flats, read_table(spark, data_dir, "code_map"), settings)


def build_recorded_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled stay table with body measures as recorded, written once."""
    return materialize(spark, build_pooled_stays(spark, data_dir, replace(DEFAULT, flat_clip=False)), "recorded_stays")


def build_stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled stay table without sex, age and body measures, which need no readings."""
    labels = {SOURCE: mimic4.build_stay_labels(spark, data_dir)}
    return pool_stays(labels, {}, read_table(spark, data_dir, "code_map"), replace(DEFAULT, flat_clip=False))


def build_stay_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled stay table with sex and age but without body measures, which need no readings."""
    people = read_table(spark, data_dir, "stays", ["stay_id", "subject_id"]).join(
        read_table(spark, data_dir, "persons", ["subject_id", "gender", "anchor_age"]), "subject_id", "left")
    none = F.lit(None).cast("double")
    flat = people.select(namespace_id(SOURCE, F.col("stay_id")).alias("patient"), F.col("gender").alias("sex"),
                         F.col("anchor_age").cast("double").alias("age"), none.alias("height"), none.alias("weight"))
    labels = {SOURCE: mimic4.build_stay_labels(spark, data_dir)}
    return pool_stays(labels, {SOURCE: flat}, read_table(spark, data_dir, "code_map"), replace(DEFAULT, flat_clip=False))


def run_pool_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pooled stay table and its flat projection; return the stay table."""
    pooled = materialize(spark, build_pooled_stays(spark, data_dir), "pooled_stays")
    write_parquet(pooled.select(*FLAT_COLUMNS), run_dir(spark, "pooled_flat"))
    return pooled


def build_pooled_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped diagnoses of every stay, tagged by source, with the namespaced person key."""
    return pool_diagnoses({SOURCE: mimic4.build_diagnoses(spark, data_dir)})


def run_pool_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pooled diagnoses table."""
    return materialize(spark, build_pooled_diagnoses(spark, data_dir), "pooled_diagnoses")


def build_harmonized_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stay's length of stay in days, and a copy capped at the configured limit."""
    return harmonize_los(mimic4.build_stay_labels(spark, data_dir))


def build_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot columns of unit type, origin and discharge place, rare levels folded into misc."""
    return one_hot_rare(mimic4.build_stay_labels(spark, data_dir), ["unit_type", "origin", "discharge_location"])


def build_observed_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry variables present in the harmonized readings, with their row counts."""
    h = build_harmonized_measurements(spark, data_dir)
    return h.groupBy("variable").agg(F.count(F.lit(1)).alias("n"))


def run_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per pooled column; raises if a key column has one."""
    return null_audit(build_pooled_stays(spark, data_dir), REQUIRED_POOLED)


def build_median_impute(spark: SparkSession, data_dir: str, by: str = "source") -> DataFrame:
    """Age, height and weight of every pooled stay, missing values filled with a median."""
    pooled = build_pooled_stays(spark, data_dir)
    groups = ["source_dataset"] if by == "source" else []
    return median_impute(pooled, ["age", "height", "weight"], groups).select("patient", "age", "height", "weight")


def build_stratified_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """A seeded sample of ``n`` stays per source from the pooled stay table."""
    pooled = materialize(spark, build_stay_outcomes(spark, data_dir).select("patient", "source_dataset"), "stays_to_sample")
    return stratified_sample(pooled, n, seed, group="source_dataset", key="patient").select(
        "patient", "source_dataset")


# ------------------------------------- the same queries in DuckDB SQL, for tests

HARMONIZED_MEASUREMENTS_SQL = f"""
WITH ev AS ({mimic4.CHART_EVENTS_SQL} UNION ALL {mimic4.LAB_EVENTS_SQL}),
names AS (SELECT DISTINCT source_label, blended FROM variable_map WHERE source_label IS NOT NULL)
SELECT DISTINCT 'mimic4-' || ev.stay_id AS patient, ev.time, n.blended AS variable,
  CASE WHEN n.blended = 'temperature' THEN (ev.value - 32.0) / 1.8
       WHEN n.blended = 'blood_glucose' THEN ev.value * 0.0555
       WHEN n.blended = 'calcium' THEN ev.value * 0.25
       WHEN n.blended = 'magnesium' THEN ev.value * 0.411
       WHEN n.blended = 'creatinine' THEN ev.value * 88.4
       WHEN n.blended = 'bilirubine' THEN ev.value * 17.39
       WHEN n.blended = 'albumin' THEN ev.value * 10.0
       WHEN n.blended = 'blood_urea_nitrogen' THEN ev.value * 0.357
       WHEN n.blended = 'phosphate' THEN ev.value * 0.323
       ELSE ev.value END AS value
FROM ev JOIN names n ON ev.variable = n.source_label
"""

_CAT = """(SELECT source_label, arg_max(target, pos) AS target FROM code_map WHERE kind = '{kind}' GROUP BY 1)"""

POOLED_STAYS_BASE_SQL = f"""
WITH lab AS ({mimic4.STAY_LABELS_SQL}), flat AS ({mimic4.STAY_FLAT_SQL})
SELECT l.patient, 'mimic4' AS source_dataset, regexp_extract(l.uniquepid, '^[^-]*-(.*)$', 1) AS original_uniquepid,
  l.uniquepid, l.care_site,
  CASE WHEN l.unit_type IS NULL THEN 'unknown' ELSE cu.target END AS unit_type,
  CASE WHEN l.discharge_location IS NULL THEN 'unknown' ELSE cd.target END AS discharge_location,
  CASE WHEN l.origin IS NULL THEN 'unknown' ELSE co.target END AS origin,
  CASE WHEN f.sex = 'M' THEN 1.0 WHEN f.sex = 'F' THEN 0.0 ELSE 0.5 END AS sex,
  f.age AS raw_age, f.height AS raw_height, f.weight AS raw_weight,
  l.lengthofstay, l.mortality, 1 AS from_US
FROM lab l LEFT JOIN flat f ON l.patient = f.patient
LEFT JOIN {_CAT.format(kind='unit_type')} cu ON l.unit_type = cu.source_label
LEFT JOIN {_CAT.format(kind='discharge')} cd ON l.discharge_location = cd.source_label
LEFT JOIN {_CAT.format(kind='origin')} co ON l.origin = co.source_label
"""

_Q = "quantile_cont({c}, 0.05) AS {c}_lo, quantile_cont({c}, 0.5) AS {c}_m, quantile_cont({c}, 0.95) AS {c}_hi"


def _clip_sql(c: str) -> str:
    lo = f"CASE WHEN q.{c}_lo = q.{c}_hi THEN 0.5 * q.{c}_m ELSE q.{c}_lo END"
    hi = f"CASE WHEN q.{c}_lo = q.{c}_hi THEN 2.0 * q.{c}_m ELSE q.{c}_hi END"
    low = f"(q.{c}_m - 4 * (q.{c}_m - ({lo})))"
    high = f"(q.{c}_m + 4 * (({hi}) - q.{c}_m))"
    return (f"CASE WHEN b.raw_{c} < {low} THEN {low} WHEN b.raw_{c} > {high} THEN {high} "
            f"ELSE b.raw_{c} END AS {c}")


POOLED_STAYS_SQL = f"""
WITH b AS ({POOLED_STAYS_BASE_SQL}),
q AS (SELECT {_Q.format(c='raw_age').replace('raw_age_', 'age_')}, {_Q.format(c='raw_height').replace('raw_height_', 'height_')},
             {_Q.format(c='raw_weight').replace('raw_weight_', 'weight_')} FROM b)
SELECT b.patient, b.source_dataset, b.original_uniquepid, b.uniquepid, b.care_site, b.unit_type,
       b.discharge_location, b.origin, b.sex, {_clip_sql('age')}, {_clip_sql('height')}, {_clip_sql('weight')},
       b.raw_age, b.raw_height, b.raw_weight, b.lengthofstay, b.mortality, b.from_US
FROM b, q
"""

POOLED_DIAGNOSES_SQL = f"""
SELECT 'mimic4' AS source_dataset, uniquepid, patient, diagnosis_name, diagnosis_concept_id,
       diagnosis_start, diagnosis_source_value
FROM ({mimic4.DIAGNOSES_SQL})
"""

HARMONIZED_LOS_SQL = f"""
SELECT patient, lengthofstay AS true_lengthofstay,
       CASE WHEN lengthofstay > 14.0 THEN 14.0 ELSE lengthofstay END AS lengthofstay
FROM ({mimic4.STAY_LABELS_SQL})
"""

OBSERVED_VARIABLES_SQL = f"""
SELECT variable, count(*) AS n FROM ({HARMONIZED_MEASUREMENTS_SQL}) GROUP BY 1
"""

MEDIAN_IMPUTE_SQL = f"""
WITH p AS ({POOLED_STAYS_SQL}),
m AS (SELECT source_dataset, median(age) AS ma, median(height) AS mh, median(weight) AS mw FROM p GROUP BY 1)
SELECT p.patient, coalesce(p.age, m.ma) AS age, coalesce(p.height, m.mh) AS height,
       coalesce(p.weight, m.mw) AS weight
FROM p JOIN m ON p.source_dataset = m.source_dataset
"""
