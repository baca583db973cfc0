"""Export of the harmonized data to the OMOP Common Data Model (CDM).

Every fact is placed on one fixed epoch (2000-01-01) plus its time since
ICU admission.  Keys are stable numbers: a prefix digit naming the table
followed by md5(key text) mod 10^12 (persons 1, visits 2, conditions 5, care
sites 6, locations 7, observation periods 8), or a 63-bit row hash for
large fact tables.  Visit and person ids of facts come from joining the
visit table on the stay key, so a fact whose stay has no visit keeps a NULL
person and shows up in the orphan report.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

from wardflow.config import CDM_EPOCH, MICROS_PER_HOUR
from wardflow.functions.codes import right_closed_band
from wardflow.functions.keys import row_fingerprint, surrogate_key
from wardflow.functions.timeops import from_epoch
from wardflow.operators.audit import AuditError, orphan_count, reject_rows
from wardflow.operators.joins import bounded_broadcast, last_by_position
from wardflow.operators.reshape import conform_schema
from wardflow.plans import drugs, harmonize
from wardflow.sources.sinks import materialize, write_parquet
from wardflow.sources.tables import read_table
from wardflow.session import run_dir

log = logging.getLogger(__name__)

# OMOP concept ids used by the export.
GENDER_CONCEPTS = {1.0: 8507, 0.0: 8532}
VISIT_CONCEPT = 32037
VISIT_TYPE_CONCEPT = 44818518
EHR_TYPE_CONCEPT = 32817
DRUG_TYPE_CONCEPT = 43542358
OBSERVATION_TYPE_CONCEPT = 38000280
# Body-size observations: name -> (concept, unit concept, band width, low edge, high edge, open ends).
BODY_OBSERVATIONS = {
    "age": (44804452, 9448, 5.0, 0.0, 95.0, False),
    "weight": (3711521, 9529, 5.0, 30.0, 145.0, True),
    "height": (607590, 8582, 5.0, 120.0, 205.0, True),
}
# Country of each source database, and the concept of each country.
SOURCE_COUNTRY = {"mimic3": "US", "mimic4": "US", "eicu": "US", "amsterdam": "NL", "hirid": "CH"}
COUNTRY_CONCEPTS = {"US": 4330442, "NL": 4320169, "CH": 4330427}
# Concepts of the shared unit types, and of the places patients come from or go to.
UNIT_CONCEPTS = {"medical": 40481392, "surgical": 4305366, "cardiac": 4149943, "neuro": 4148496, "mixed": 4160026}
PLACE_CONCEPTS = {"emergency": 9203, "operating room": 4021813, "other hospital": 4318944, "home": 4139502, "other": 8844,
                  "death": 0, "unknown": 0}
# Domains that the export always lists: name -> concept id.
DOMAINS = {"Visit": 8, "Type Concept": 58, "Observation": 27, "Drug": 13, "Unit": 16, "Measurement": 21}
VALID_FROM = _dt.date(2000, 1, 1)
VALID_TO = _dt.date(2099, 12, 31)
OBSERVATION_HOURS = 5

# Tables of CDM 5.4 that the export fills.
FILLED_TABLES = (
    "person", "visit_occurrence", "death", "observation", "condition_occurrence", "measurement",
    "drug_exposure", "drug_strength", "observation_period", "care_site", "location", "concept",
    "source_to_concept_map", "domain", "visit_detail", "drug_era",
)
# The remaining tables of CDM 5.4; they are written empty, with the columns a
# caller supplies or those of CDM 5.4 (``UNFILLED_SCHEMAS``).
UNFILLED_TABLES = (
    "procedure_occurrence", "device_exposure", "note", "note_nlp", "specimen",
    "fact_relationship", "provider", "payer_plan_period", "cost", "dose_era",
    "condition_era", "episode", "episode_event", "metadata", "cdm_source", "vocabulary",
    "concept_class", "concept_relationship", "relationship", "concept_synonym", "concept_ancestor",
    "cohort", "cohort_definition",
)


def _epoch_ts():
    return F.lit(CDM_EPOCH).cast("timestamp_ntz")


def person_key(uniquepid):
    """Person id: digit 1, then the md5-based key of the person text key."""
    return surrogate_key(1, uniquepid)


def visit_key(patient):
    """Visit id: digit 2, then the md5-based key of the stay text key."""
    return surrogate_key(2, patient)


def location_key(country):
    """Location id: digit 7, then the md5-based key of the country code."""
    return surrogate_key(7, country)


def _map(mapping: dict, key):
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), key)


def person(pooled: DataFrame) -> DataFrame:
    """One row per person, from the stay with the lowest stay key."""
    first = pooled.groupBy("uniquepid").agg(
        F.min_by(F.struct("sex", "raw_age", "source_dataset"), F.col("patient")).alias("s"))
    year = (F.lit(2000.0) - F.col("s.raw_age")).cast("int")
    country = _map(SOURCE_COUNTRY, F.col("s.source_dataset"))
    return first.select(
        person_key(F.col("uniquepid")).alias("person_id"),
        _map(GENDER_CONCEPTS, F.col("s.sex")).cast("int").alias("gender_concept_id"),
        year.alias("year_of_birth"),
        F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("birth_datetime"),
        F.when(country.isNotNull(), location_key(country)).alias("location_id"),
        F.col("uniquepid").alias("person_source_value"),
        F.col("s.sex").cast("string").alias("gender_source_value"),
    )


def _visit_end() -> Column:
    """The epoch plus the stay's length, to the second."""
    seconds = F.bround(F.col("lengthofstay") * F.lit(86400.0), 0).cast("long")
    return F.timestamp_add("SECOND", seconds, _epoch_ts())


def visit_detail(pooled: DataFrame) -> DataFrame:
    """One row per visit: the kind of unit, where the patient came from and went to, as concepts."""
    return pooled.select(
        surrogate_key(9, F.col("patient"), F.lit("detail")).alias("visit_detail_id"),
        visit_key(F.col("patient")).alias("visit_occurrence_id"),
        person_key(F.col("uniquepid")).alias("person_id"),
        F.coalesce(_map(UNIT_CONCEPTS, F.col("unit_type")), F.lit(0)).cast("int").alias("visit_detail_concept_id"),
        _epoch_ts().alias("visit_detail_start_datetime"),
        _visit_end().alias("visit_detail_end_datetime"),
        _map(PLACE_CONCEPTS, F.col("origin")).cast("int").alias("admitted_from_concept_id"),
        _map(PLACE_CONCEPTS, F.col("discharge_location")).cast("int").alias("discharged_to_concept_id"),
        F.col("patient").alias("visit_detail_source_value"),
    )


def drug_era(exposures: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Unbroken spans of exposure of a person to an ingredient.

    An exposure joins the current era if it starts at most ``max_gap_days``
    after the latest end so far.  ``gap_days`` counts the days of an era that
    no exposure covers.
    """
    key = ["person_id", "drug_concept_id"]
    days = exposures.where(F.col("person_id").isNotNull() & (F.col("drug_concept_id") != 0)).select(
        *key, F.to_date("drug_exposure_start_datetime").alias("start"), F.to_date("drug_exposure_end_datetime").alias("end"))
    # Exposures of the same days count as one row with their number.
    days = days.groupBy(*key, "start", "end").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*key).orderBy("start", "end")
    gap = F.datediff("start", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    dated = days.withColumn("gap", gap).withColumn(
        "era", F.count_if(F.col("gap").isNull() | (F.col("gap") > max_gap_days)).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    uncovered = F.when(F.col("gap").between(2, max_gap_days), F.col("gap") - 1).otherwise(0)
    eras = dated.groupBy(*key, "era").agg(
        F.min("start").alias("drug_era_start_date"), F.max("end").alias("drug_era_end_date"),
        F.sum("n").alias("drug_exposure_count"), F.sum(uncovered).cast("long").alias("gap_days"))
    return eras.select(row_fingerprint(*[F.col(c) for c in (*key, "drug_era_start_date")]).alias("drug_era_id"),
                       *key, "drug_era_start_date", "drug_era_end_date", "drug_exposure_count", "gap_days")


def visit_occurrence(pooled: DataFrame) -> DataFrame:
    """One visit per stay, from the epoch to the epoch plus the length of stay.

    The concepts of where the patient came from and went to are those of :func:`visit_detail`.
    """
    start = _epoch_ts()
    end = _visit_end()
    return pooled.select(
        visit_key(F.col("patient")).alias("visit_occurrence_id"),
        person_key(F.col("uniquepid")).alias("person_id"),
        F.lit(VISIT_CONCEPT).alias("visit_concept_id"),
        F.to_date(start).alias("visit_start_date"),
        start.alias("visit_start_datetime"),
        F.to_date(end).alias("visit_end_date"),
        end.alias("visit_end_datetime"),
        F.lit(VISIT_TYPE_CONCEPT).alias("visit_type_concept_id"),
        _map(PLACE_CONCEPTS, F.col("origin")).cast("int").alias("admitted_from_concept_id"),
        _map(PLACE_CONCEPTS, F.col("discharge_location")).cast("int").alias("discharged_to_concept_id"),
        F.col("patient").alias("visit_source_value"),
    )


def death(pooled: DataFrame, visits: DataFrame) -> DataFrame:
    """One death per person who died during a stay, dated at that visit's end."""
    died = pooled.where(F.col("mortality") == 1).select("patient", "uniquepid")
    v = visits.select(F.col("visit_source_value").alias("patient"), "visit_end_datetime")
    first = died.join(v, "patient").groupBy("uniquepid").agg(
        F.min_by("visit_end_datetime", F.col("patient")).alias("t"))
    return first.select(
        person_key(F.col("uniquepid")).alias("person_id"),
        F.to_date("t").alias("death_date"),
        F.col("t").alias("death_datetime"),
        F.lit(EHR_TYPE_CONCEPT).alias("death_type_concept_id"),
    )


def observation(pooled: DataFrame) -> DataFrame:
    """Age, weight and height of every stay at five hours after admission."""
    rows = F.array(*[
        F.struct(F.lit(concept).alias("concept"), F.lit(unit).alias("unit"),
                 F.col(f"raw_{name}").cast("double").alias("value"),
                 right_closed_band(F.col(f"raw_{name}").cast("double"), width, low, high, open_ends,
                                   decimals=open_ends).alias("band"))
        for name, (concept, unit, width, low, high, open_ends) in BODY_OBSERVATIONS.items()
    ])
    long = pooled.select("patient", "uniquepid", F.explode(rows).alias("o"))
    when = F.timestamp_add("MICROSECOND", F.lit(OBSERVATION_HOURS * MICROS_PER_HOUR), _epoch_ts())
    return long.select(
        row_fingerprint(F.col("patient"), F.col("o.concept")).alias("observation_id"),
        person_key(F.col("uniquepid")).alias("person_id"),
        visit_key(F.col("patient")).alias("visit_occurrence_id"),
        F.col("o.concept").cast("int").alias("observation_concept_id"),
        when.alias("observation_datetime"),
        F.lit(OBSERVATION_TYPE_CONCEPT).alias("observation_type_concept_id"),
        F.col("o.value").alias("value_as_number"),
        F.col("o.band").alias("value_as_string"),
        F.col("o.unit").cast("int").alias("unit_concept_id"),
    )


def condition_occurrence(pooled_diagnoses: DataFrame) -> DataFrame:
    """One condition per person, diagnosis code and start time."""
    d = pooled_diagnoses.groupBy("uniquepid", "diagnosis_source_value", "diagnosis_start").agg(
        F.min_by(F.struct("patient", "diagnosis_concept_id"), F.col("patient")).alias("s"))
    start = from_epoch(F.col("diagnosis_start"))
    return d.select(
        surrogate_key(5, F.col("uniquepid"), F.col("diagnosis_source_value"), start.cast("string"))
        .alias("condition_occurrence_id"),
        person_key(F.col("uniquepid")).alias("person_id"),
        visit_key(F.col("s.patient")).alias("visit_occurrence_id"),
        F.col("s.diagnosis_concept_id").cast("int").alias("condition_concept_id"),
        F.to_date(start).alias("condition_start_date"),
        start.alias("condition_start_datetime"),
        F.lit(EHR_TYPE_CONCEPT).alias("condition_type_concept_id"),
        F.col("diagnosis_source_value").alias("condition_source_value"),
    )


def _with_visit(facts: DataFrame, visits: DataFrame) -> DataFrame:
    v = visits.select(F.col("visit_source_value").alias("__p"), F.col("person_id"))
    out = facts.join(v, facts["patient"] == F.col("__p"), "left").drop("__p")
    return out.withColumn("visit_occurrence_id", visit_key(F.col("patient")))


def measurement(harmonized: DataFrame, visits: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Every harmonized reading, with registry concept and unit (0 when unknown)."""
    concepts = variable_map.groupBy(F.col("blended").alias("__v")).agg(
        F.max("concept_id").alias("__c"), F.max("unit_concept_id").alias("__u"))
    m = _with_visit(harmonized, visits)
    m = m.join(bounded_broadcast(concepts), m["variable"] == F.col("__v"), "left")
    t = from_epoch(F.col("time"))
    return m.select(
        row_fingerprint(F.col("patient"), F.col("time"), F.col("variable"), F.col("value")).alias("measurement_id"),
        "person_id", "visit_occurrence_id",
        F.coalesce(F.col("__c"), F.lit(0)).cast("int").alias("measurement_concept_id"),
        F.to_date(t).alias("measurement_date"),
        t.alias("measurement_datetime"),
        F.col("value").alias("value_as_number"),
        F.coalesce(F.col("__u"), F.lit(0)).cast("int").alias("unit_concept_id"),
        F.col("variable").alias("measurement_source_value"),
    )


def _ingredient_concepts(code_map: DataFrame) -> DataFrame:
    rows = code_map.where(F.col("kind") == "ingredient")
    return last_by_position(rows, "source_label", ["concept_id"]).select(
        F.col("source_label").alias("__ing"), F.col("concept_id").alias("__ing_cid"))


def drug_exposure(medications: DataFrame, visits: DataFrame, code_map: DataFrame) -> DataFrame:
    """Harmonized medications with ingredient, route and dominant-unit quantity."""
    meds = drugs.with_dominant_quantity(medications, "variable")
    meds = _with_visit(meds, visits)
    meds = meds.join(bounded_broadcast(_ingredient_concepts(code_map)), meds["variable"] == F.col("__ing"), "left")
    routes = last_by_position(code_map.where(F.col("kind") == "route"), "source_label", ["concept_id"]).select(
        F.col("source_label").alias("__route"), F.col("concept_id").alias("__route_cid"))
    meds = meds.join(bounded_broadcast(routes), meds["route"] == F.col("__route"), "left")
    return meds.select(
        row_fingerprint(*[F.col(c) for c in ("patient", "start", "dose", "dose_unit", "route", "end",
                                            "original_drugname", "variable")]).alias("drug_exposure_id"),
        "person_id", "visit_occurrence_id",
        F.coalesce(F.col("__ing_cid"), F.lit(0)).cast("int").alias("drug_concept_id"),
        from_epoch(F.col("start")).alias("drug_exposure_start_datetime"),
        from_epoch(F.col("end")).alias("drug_exposure_end_datetime"),
        F.lit(DRUG_TYPE_CONCEPT).alias("drug_type_concept_id"),
        F.col("quantity").cast("double"),
        F.col("__route_cid").cast("int").alias("route_concept_id"),
        F.col("original_drugname").alias("drug_source_value"),
    )


def drug_strength(medications: DataFrame, code_map: DataFrame) -> DataFrame:
    """Per drug, the unit concept of its dominant dose unit (0 when unknown)."""
    names = medications.select("variable").distinct()
    units = drugs.dominant_unit(medications, "variable")
    dose_units = last_by_position(code_map.where(F.col("kind") == "dose_unit"), "source_label", ["concept_id"]) \
        .select(F.col("source_label").alias("__unit"), F.col("concept_id").alias("__unit_cid"))
    out = names.join(units, "variable", "left")
    out = out.join(bounded_broadcast(_ingredient_concepts(code_map)), out["variable"] == F.col("__ing"), "left")
    out = out.join(bounded_broadcast(dose_units), out["unit"] == F.col("__unit"), "left")
    cid = F.coalesce(F.col("__ing_cid"), F.lit(0)).cast("int")
    return out.select(
        cid.alias("drug_concept_id"), cid.alias("ingredient_concept_id"),
        F.coalesce(F.col("__unit_cid"), F.lit(0)).cast("int").alias("amount_unit_concept_id"),
        "variable",
    )


def observation_period(measurements: DataFrame) -> DataFrame:
    """One period per person from the first to the last measurement date."""
    per = measurements.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(
        F.min("measurement_date").alias("s"), F.max("measurement_date").alias("e"))
    return per.select(
        surrogate_key(8, F.col("person_id")).alias("observation_period_id"),
        "person_id",
        F.col("s").alias("observation_period_start_date"),
        F.col("e").alias("observation_period_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("period_type_concept_id"),
    )


def care_site(pooled: DataFrame) -> DataFrame:
    """Distinct (site, unit type) pairs, NULLs included, as care sites."""
    sites = pooled.select("care_site", "unit_type", "source_dataset").groupBy("care_site", "unit_type").agg(
        F.min("source_dataset").alias("__src"))
    country = _map(SOURCE_COUNTRY, F.col("__src"))
    return sites.select(
        surrogate_key(6, F.col("care_site"), F.col("unit_type")).alias("care_site_id"),
        F.col("unit_type").alias("care_site_name"),
        F.col("care_site").cast("string").alias("care_site_source_value"),
        F.when(country.isNotNull(), location_key(country)).alias("location_id"),
    )


def location(pooled: DataFrame) -> DataFrame:
    """One location per country of the pooled sources."""
    countries = pooled.select(_map(SOURCE_COUNTRY, F.col("source_dataset")).alias("c")).where(
        F.col("c").isNotNull()).distinct()
    return countries.select(location_key(F.col("c")).alias("location_id"),
                            F.col("c").alias("country_source_value"),
                            _map(COUNTRY_CONCEPTS, F.col("c")).cast("int").alias("country_concept_id"))


def source_to_concept_map(variable_map: DataFrame, code_map: DataFrame) -> DataFrame:
    """Source names (variables, ingredients, body-size names) and their concepts."""
    spark = variable_map.sparkSession
    body = spark.createDataFrame([(k, v[0]) for k, v in BODY_OBSERVATIONS.items()],
                                 "source_code string, target long")
    parts = [
        variable_map.select(F.col("blended").alias("source_code"), F.col("concept_id").alias("target")),
        code_map.where(F.col("kind") == "ingredient").select(
            F.col("source_label").alias("source_code"), F.col("concept_id").alias("target")),
        body,
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("target").isNotNull()).distinct()
    return rows.select(
        "source_code",
        F.lit(0).alias("source_concept_id"),
        F.col("target").cast("int").alias("target_concept_id"),
        F.lit(VALID_FROM).alias("valid_start_date"),
        F.lit(VALID_TO).alias("valid_end_date"),
    )


def concept(variable_map: DataFrame, code_map: DataFrame, used_ids: DataFrame | None = None) -> DataFrame:
    """Concepts the export uses, named from the registries.

    ``used_ids`` (one column ``concept_id``) restricts the result to concepts
    that occur in written tables.
    """
    spark = variable_map.sparkSession
    kind_domain = {"ingredient": "Drug", "route": "Route", "diagnosis": "Condition", "dose_unit": "Unit"}
    rows = [variable_map.select(F.col("concept_id"), F.col("blended").alias("name"), F.lit("Measurement").alias("domain")),
            variable_map.select(F.col("unit_concept_id").alias("concept_id"),
                                F.concat(F.lit("unit of "), F.col("blended")).alias("name"), F.lit("Unit").alias("domain"))]
    for kind, domain in kind_domain.items():
        rows.append(code_map.where(F.col("kind") == kind).select(
            "concept_id", F.col("target").alias("name"), F.lit(domain).alias("domain")))
    fixed = [(8507, "MALE", "Gender"), (8532, "FEMALE", "Gender"), (VISIT_CONCEPT, "Intensive Care", "Visit"),
             (VISIT_TYPE_CONCEPT, "EHR", "Type Concept"), (EHR_TYPE_CONCEPT, "EHR", "Type Concept"),
             (DRUG_TYPE_CONCEPT, "EHR administration record", "Type Concept"),
             (OBSERVATION_TYPE_CONCEPT, "Observation recorded from EHR", "Type Concept")]
    fixed += [(v[0], k, "Observation") for k, v in BODY_OBSERVATIONS.items()]
    fixed += [(v[1], f"unit of {k}", "Unit") for k, v in BODY_OBSERVATIONS.items()]
    fixed += [(v, k, "Geography") for k, v in COUNTRY_CONCEPTS.items()]
    fixed += [(v, k, "Visit") for k, v in {**PLACE_CONCEPTS, **UNIT_CONCEPTS}.items()]
    rows.append(spark.createDataFrame(fixed, "concept_id long, name string, domain string"))
    allc = rows[0]
    for r in rows[1:]:
        allc = allc.unionByName(r)
    allc = allc.where(F.col("concept_id").isNotNull() & (F.col("concept_id") != 0))
    if used_ids is not None:
        allc = allc.join(used_ids.select("concept_id").distinct(), "concept_id", "left_semi")
    best = allc.groupBy("concept_id").agg(F.min(F.struct("domain", "name")).alias("s"))
    return best.select(
        F.col("concept_id").cast("int"),
        F.col("s.name").alias("concept_name"),
        F.col("s.domain").alias("domain_id"),
        F.lit("wardflow").alias("vocabulary_id"),
        F.col("s.domain").alias("concept_class_id"),
        F.lit(None).cast("string").alias("standard_concept"),
        F.col("concept_id").cast("string").alias("concept_code"),
        F.lit(VALID_FROM).alias("valid_start_date"),
        F.lit(VALID_TO).alias("valid_end_date"),
        F.lit(None).cast("string").alias("invalid_reason"),
    )


def domain(concepts: DataFrame) -> DataFrame:
    """The domains of ``concepts``, those its vocabulary of domains names, and those always used.

    Outside the fixed ones, a domain's concept is the smallest of its name in
    that vocabulary, or 0.
    """
    spark = concepts.sparkSession
    named = concepts.where(F.col("vocabulary_id") == "Domain").select(
        F.col("concept_name").alias("domain_name"), F.col("concept_id").cast("int").alias("id"), F.lit(1).alias("rank"))
    used = concepts.select(F.col("domain_id").alias("domain_name"), F.lit(0).alias("id"), F.lit(2).alias("rank"))
    fixed = spark.createDataFrame([(k, v, 0) for k, v in DOMAINS.items()], "domain_name string, id int, rank int")
    best = fixed.unionByName(named).unionByName(used).where("domain_name is not null").groupBy("domain_name").agg(
        F.min(F.struct("rank", "id")).alias("b"))
    return best.select(F.col("domain_name").alias("domain_id"), "domain_name", F.col("b.id").alias("domain_concept_id"))


DOMAIN_SQL = """
WITH fixed(name, id) AS (VALUES ('Visit', 8), ('Type Concept', 58), ('Observation', 27), ('Drug', 13), ('Unit', 16), ('Measurement', 21)),
named AS (SELECT concept_name AS name, min(concept_id) AS id FROM concept WHERE vocabulary_id = 'Domain' GROUP BY 1),
names AS (SELECT domain_id AS name FROM concept UNION SELECT name FROM named UNION SELECT name FROM fixed)
SELECT name AS domain_id, name AS domain_name, coalesce(fixed.id, named.id, 0)::INTEGER AS domain_concept_id
FROM names LEFT JOIN fixed USING (name) LEFT JOIN named USING (name) WHERE name IS NOT NULL
"""


# ---------------------------------------------------------------- schemas

# Columns of the CDM 5.4 tables the export writes empty, in table order.
UNFILLED_COLUMNS = {
    "procedure_occurrence": (
        "procedure_occurrence_id person_id procedure_concept_id procedure_date procedure_datetime "
        "procedure_end_date procedure_end_datetime procedure_type_concept_id modifier_concept_id quantity "
        "provider_id visit_occurrence_id visit_detail_id procedure_source_value procedure_source_concept_id "
        "modifier_source_value"),
    "device_exposure": (
        "device_exposure_id person_id device_concept_id device_exposure_start_date "
        "device_exposure_start_datetime device_exposure_end_date device_exposure_end_datetime "
        "device_type_concept_id unique_device_id production_id quantity provider_id visit_occurrence_id "
        "visit_detail_id device_source_value device_source_concept_id unit_concept_id unit_source_value "
        "unit_source_concept_id"),
    "note": (
        "note_id person_id note_date note_datetime note_type_concept_id note_class_concept_id note_title "
        "note_text encoding_concept_id language_concept_id provider_id visit_occurrence_id visit_detail_id "
        "note_source_value note_event_id note_event_field_concept_id"),
    "note_nlp": (
        "note_nlp_id note_id section_concept_id snippet offset lexical_variant note_nlp_concept_id "
        "note_nlp_source_concept_id nlp_system nlp_date nlp_datetime term_exists term_temporal term_modifiers"),
    "specimen": (
        "specimen_id person_id specimen_concept_id specimen_type_concept_id specimen_date specimen_datetime "
        "quantity unit_concept_id anatomic_site_concept_id disease_status_concept_id specimen_source_id "
        "specimen_source_value unit_source_value anatomic_site_source_value disease_status_source_value"),
    "fact_relationship": "domain_concept_id_1 fact_id_1 domain_concept_id_2 fact_id_2 relationship_concept_id",
    "provider": (
        "provider_id provider_name npi dea specialty_concept_id care_site_id year_of_birth gender_concept_id "
        "provider_source_value specialty_source_value specialty_source_concept_id gender_source_value "
        "gender_source_concept_id"),
    "payer_plan_period": (
        "payer_plan_period_id person_id payer_plan_period_start_date payer_plan_period_end_date "
        "payer_concept_id payer_source_value payer_source_concept_id plan_concept_id plan_source_value "
        "plan_source_concept_id sponsor_concept_id sponsor_source_value sponsor_source_concept_id "
        "family_source_value stop_reason_concept_id stop_reason_source_value stop_reason_source_concept_id"),
    "cost": (
        "cost_id cost_event_id cost_domain_id cost_type_concept_id currency_concept_id total_charge "
        "total_cost total_paid paid_by_payer paid_by_patient paid_patient_copay paid_patient_coinsurance "
        "paid_patient_deductible paid_by_primary paid_ingredient_cost paid_dispensing_fee "
        "payer_plan_period_id amount_allowed revenue_code_concept_id revenue_code_source_value "
        "drg_concept_id drg_source_value"),
    "dose_era": (
        "dose_era_id person_id drug_concept_id unit_concept_id dose_value dose_era_start_date "
        "dose_era_end_date"),
    "condition_era": (
        "condition_era_id person_id condition_concept_id condition_era_start_date condition_era_end_date "
        "condition_occurrence_count"),
    "episode": (
        "episode_id person_id episode_concept_id episode_start_date episode_start_datetime episode_end_date "
        "episode_end_datetime episode_parent_id episode_number episode_object_concept_id "
        "episode_type_concept_id episode_source_value episode_source_concept_id"),
    "episode_event": "episode_id event_id episode_event_field_concept_id",
    "metadata": (
        "metadata_id metadata_concept_id metadata_type_concept_id name value_as_string value_as_concept_id "
        "value_as_number metadata_date metadata_datetime"),
    "cdm_source": (
        "cdm_source_name cdm_source_abbreviation cdm_holder source_description "
        "source_documentation_reference cdm_etl_reference source_release_date cdm_release_date cdm_version "
        "cdm_version_concept_id vocabulary_version"),
    "vocabulary": "vocabulary_id vocabulary_name vocabulary_reference vocabulary_version vocabulary_concept_id",
    "concept_class": "concept_class_id concept_class_name concept_class_concept_id",
    "concept_relationship": "concept_id_1 concept_id_2 relationship_id valid_start_date valid_end_date invalid_reason",
    "relationship": (
        "relationship_id relationship_name is_hierarchical defines_ancestry reverse_relationship_id "
        "relationship_concept_id"),
    "concept_synonym": "concept_id concept_synonym_name language_concept_id",
    "concept_ancestor": (
        "ancestor_concept_id descendant_concept_id min_levels_of_separation max_levels_of_separation"),
    "cohort": "cohort_definition_id subject_id cohort_start_date cohort_end_date",
    "cohort_definition": (
        "cohort_definition_id cohort_definition_name cohort_definition_description definition_type_concept_id "
        "cohort_definition_syntax subject_concept_id cohort_initiation_date"),
}
# Identifier columns holding codes rather than numbers.
_TEXT_IDS = {"specimen_source_id", "vocabulary_id", "concept_class_id", "relationship_id",
             "reverse_relationship_id", "cost_domain_id", "unique_device_id", "production_id"}
# Whole-number columns that are not identifiers.
_COUNTS = {"year_of_birth", "drug_exposure_count", "condition_occurrence_count", "gap_days", "episode_number",
           "min_levels_of_separation", "max_levels_of_separation"}


def _cdm_type(name: str):
    """Spark type of a CDM column, from its name."""
    if name.endswith("_datetime"):
        return TimestampNTZType()
    if name.endswith("_date"):
        return DateType()
    if name in _TEXT_IDS:
        return StringType()
    if "concept_id" in name or name in _COUNTS:
        return IntegerType()
    if name.endswith("_id") or name.endswith("_id_1") or name.endswith("_id_2"):
        return LongType()
    if name in ("quantity", "dose_value", "value_as_number", "amount_allowed") or name.startswith(("total_", "paid_")):
        return DoubleType()
    return StringType()


UNFILLED_SCHEMAS = {t: StructType([StructField(c, _cdm_type(c), True) for c in cols.split()])
                    for t, cols in UNFILLED_COLUMNS.items()}


_TYPES = {"long": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
          "date": DateType(), "timestamp": TimestampNTZType()}


def _schema(key: str, *fields: tuple[str, str]) -> StructType:
    """A table schema whose first column, ``key``, is a non-NULL surrogate key."""
    return StructType([StructField(key, LongType(), False)]
                      + [StructField(name, _TYPES[kind], True) for name, kind in fields])


def _plain_schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


# Column names and types of each table the export fills, in CDM 5.4 order.
CDM_SCHEMAS = {
    "person": _schema(
        "person_id", ("gender_concept_id", "int"), ("year_of_birth", "int"), ("birth_datetime", "timestamp"),
        ("location_id", "long"), ("person_source_value", "string"), ("gender_source_value", "string")),
    "visit_occurrence": _schema(
        "visit_occurrence_id", ("person_id", "long"), ("visit_concept_id", "int"), ("visit_start_date", "date"),
        ("visit_start_datetime", "timestamp"), ("visit_end_date", "date"), ("visit_end_datetime", "timestamp"),
        ("visit_type_concept_id", "int"), ("admitted_from_concept_id", "int"),
        ("discharged_to_concept_id", "int"), ("visit_source_value", "string")),
    "death": _plain_schema(
        ("person_id", "long"), ("death_date", "date"), ("death_datetime", "timestamp"),
        ("death_type_concept_id", "int")),
    "observation": _schema(
        "observation_id", ("person_id", "long"), ("visit_occurrence_id", "long"), ("observation_concept_id", "int"),
        ("observation_datetime", "timestamp"), ("observation_type_concept_id", "int"),
        ("value_as_number", "double"), ("value_as_string", "string"), ("unit_concept_id", "int")),
    "condition_occurrence": _schema(
        "condition_occurrence_id", ("person_id", "long"), ("visit_occurrence_id", "long"),
        ("condition_concept_id", "int"), ("condition_start_date", "date"), ("condition_start_datetime", "timestamp"),
        ("condition_type_concept_id", "int"), ("condition_source_value", "string")),
    "measurement": _schema(
        "measurement_id", ("person_id", "long"), ("visit_occurrence_id", "long"), ("measurement_concept_id", "int"),
        ("measurement_date", "date"), ("measurement_datetime", "timestamp"), ("value_as_number", "double"),
        ("unit_concept_id", "int"), ("measurement_source_value", "string")),
    "drug_exposure": _schema(
        "drug_exposure_id", ("person_id", "long"), ("visit_occurrence_id", "long"), ("drug_concept_id", "int"),
        ("drug_exposure_start_datetime", "timestamp"), ("drug_exposure_end_datetime", "timestamp"),
        ("drug_type_concept_id", "int"), ("quantity", "double"), ("route_concept_id", "int"),
        ("drug_source_value", "string")),
    "drug_strength": _plain_schema(
        ("drug_concept_id", "int"), ("ingredient_concept_id", "int"), ("amount_unit_concept_id", "int"),
        ("variable", "string")),
    "observation_period": _schema(
        "observation_period_id", ("person_id", "long"), ("observation_period_start_date", "date"),
        ("observation_period_end_date", "date"), ("period_type_concept_id", "int")),
    "care_site": _schema(
        "care_site_id", ("care_site_name", "string"), ("care_site_source_value", "string"), ("location_id", "long")),
    "location": _schema("location_id", ("country_source_value", "string"), ("country_concept_id", "int")),
    "concept": _plain_schema(
        ("concept_id", "int"), ("concept_name", "string"), ("domain_id", "string"), ("vocabulary_id", "string"),
        ("concept_class_id", "string"), ("standard_concept", "string"), ("concept_code", "string"),
        ("valid_start_date", "date"), ("valid_end_date", "date"), ("invalid_reason", "string")),
    "source_to_concept_map": _plain_schema(
        ("source_code", "string"), ("source_concept_id", "int"), ("target_concept_id", "int"),
        ("valid_start_date", "date"), ("valid_end_date", "date")),
    "visit_detail": _schema(
        "visit_detail_id", ("visit_occurrence_id", "long"), ("person_id", "long"), ("visit_detail_concept_id", "int"),
        ("visit_detail_start_datetime", "timestamp"), ("visit_detail_end_datetime", "timestamp"),
        ("admitted_from_concept_id", "int"), ("discharged_to_concept_id", "int"), ("visit_detail_source_value", "string")),
    "drug_era": _schema(
        "drug_era_id", ("person_id", "long"), ("drug_concept_id", "int"), ("drug_era_start_date", "date"),
        ("drug_era_end_date", "date"), ("drug_exposure_count", "long"), ("gap_days", "long")),
    "domain": _plain_schema(("domain_id", "string"), ("domain_name", "string"), ("domain_concept_id", "int")),
}


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast a built table to its declared CDM schema, where one is declared.

    Fails if the table lacks a column.
    """
    schema = CDM_SCHEMAS.get(name)
    missing = sorted(set(schema.names) - set(df.columns)) if schema is not None else []
    if missing:
        raise AuditError(f"{name} lacks the columns {', '.join(missing)}")
    return conform_schema(df, schema) if schema is not None else df


# ---------------------------------------------------------------- jobs


def _t(spark, d, name):
    return read_table(spark, d, name)


def build_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """PERSON rows of the pooled stays (not written)."""
    return person(harmonize.build_recorded_stays(spark, data_dir))


def run_cdm_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, cast and write the PERSON table."""
    return materialize(spark, check_schema(build_person(spark, data_dir), "person"), "cdm_person")


def build_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """VISIT_OCCURRENCE rows, one per pooled stay, cast to the declared schema (not written)."""
    return check_schema(visit_occurrence(harmonize.build_stay_outcomes(spark, data_dir)), "visit_occurrence")


def run_cdm_visit_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the VISIT_OCCURRENCE table and return it."""
    return materialize(spark, build_visits(spark, data_dir), "cdm_visit_occurrence")


def run_cdm_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DEATH table (one row per person who died during a stay) and return it."""
    stays = harmonize.build_stay_outcomes(spark, data_dir)
    return materialize(spark, check_schema(death(stays, visit_occurrence(stays)), "death"), "cdm_death")


def run_cdm_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the OBSERVATION table (age, weight and height of every stay) and return it."""
    return materialize(spark, check_schema(observation(harmonize.build_pooled_stays(spark, data_dir)), "observation"),
                       "cdm_observation")


def run_cdm_condition_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CONDITION_OCCURRENCE table from distinct pooled diagnoses and return it."""
    diag = harmonize.build_pooled_diagnoses(spark, data_dir).distinct()
    return materialize(spark, check_schema(condition_occurrence(diag), "condition_occurrence"), "cdm_condition_occurrence")


def build_measurement(spark: SparkSession, data_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """MEASUREMENT rows of every harmonized reading, joined to ``visits`` (built when not given)."""
    visits = visits if visits is not None else visit_occurrence(harmonize.build_stay_outcomes(spark, data_dir))
    return measurement(harmonize.build_harmonized_measurements(spark, data_dir), visits,
                       _t(spark, data_dir, "variable_map"))


def run_cdm_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write MEASUREMENT and report visit ids absent from VISIT_OCCURRENCE."""
    visits = materialize(spark, build_visits(spark, data_dir), "cdm_visit_occurrence")
    out = materialize(spark, check_schema(build_measurement(spark, data_dir, visits), "measurement"), "cdm_measurement")
    n = orphan_count(out, visits, "visit_occurrence_id")
    if n:
        log.warning("MEASUREMENT has %d visit ids absent from VISIT_OCCURRENCE", n)
    return out


def build_drug_exposure(spark: SparkSession, data_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """DRUG_EXPOSURE rows of the harmonized medications, joined to ``visits`` (built when not given)."""
    visits = visits if visits is not None else visit_occurrence(harmonize.build_stay_outcomes(spark, data_dir))
    return drug_exposure(drugs.build_harmonized_medications(spark, data_dir), visits, _t(spark, data_dir, "code_map"))


def run_cdm_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DRUG_EXPOSURE table and return it."""
    return materialize(spark, check_schema(build_drug_exposure(spark, data_dir), "drug_exposure"), "cdm_drug_exposure")


def build_drug_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """DRUG_STRENGTH rows: each drug's dominant dose unit as a unit concept."""
    out = drug_strength(drugs.build_harmonized_medications(spark, data_dir), _t(spark, data_dir, "code_map"))
    return check_schema(out, "drug_strength")


def run_cdm_observation_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write MEASUREMENT, then OBSERVATION_PERIOD (first to last measurement date per person)."""
    m = materialize(spark, build_measurement(spark, data_dir), "cdm_measurement")
    return materialize(spark, check_schema(observation_period(m), "observation_period"), "cdm_observation_period")


def run_cdm_care_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CARE_SITE table (distinct site and unit type) and return it."""
    return materialize(spark, check_schema(care_site(harmonize.build_stay_outcomes(spark, data_dir)), "care_site"),
                       "cdm_care_site")


def concept_columns(df: DataFrame) -> list[str]:
    """The columns of a table that hold concepts."""
    return [c for c in df.columns if c.endswith("concept_id")]


def build_concept(spark: SparkSession, data_dir: str) -> DataFrame:
    """CONCEPT rows of the concepts and units that occur in the export's tables, named from the registries."""
    ids = [df.select(F.explode(F.array(*[F.col(c).cast("long") for c in concept_columns(df)])).alias("concept_id")).distinct()
           for df in build_tables(spark, data_dir).values() if concept_columns(df)]
    used = materialize(spark, reduce(DataFrame.unionByName, ids), "used_concepts")
    return check_schema(concept(_t(spark, data_dir, "variable_map"), _t(spark, data_dir, "code_map"), used), "concept")


def run_cdm_visit_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the VISIT_DETAIL table and return it."""
    return materialize(spark, visit_detail(harmonize.build_stay_outcomes(spark, data_dir)), "cdm_visit_detail")


def run_cdm_drug_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DRUG_ERA table and return it."""
    return materialize(spark, drug_era(build_drug_exposure(spark, data_dir)), "cdm_drug_era")


def run_cdm_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the DOMAIN table of the vocabulary's concepts and return it."""
    return materialize(spark, check_schema(domain(_t(spark, data_dir, "concept")), "domain"), "cdm_domain")


def run_cdm_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the LOCATION table: one row per country of the pooled stays' sources."""
    out = check_schema(location(harmonize.build_stay_outcomes(spark, data_dir)), "location")
    return materialize(spark, out, "cdm_location")


def run_cdm_source_to_concept_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SOURCE_TO_CONCEPT_MAP table and return it."""
    out = source_to_concept_map(_t(spark, data_dir, "variable_map"), _t(spark, data_dir, "code_map"))
    return materialize(spark, check_schema(out, "source_to_concept_map"), "cdm_source_to_concept_map")


def build_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visit ids of each fact table absent from the visit table."""
    pooled = materialize(spark, harmonize.build_pooled_stays(spark, data_dir), "pooled_stays")
    visits = materialize(spark, visit_occurrence(pooled), "cdm_visit_occurrence")
    facts = {
        "measurement": build_measurement(spark, data_dir, visits),
        "drug_exposure": build_drug_exposure(spark, data_dir, visits),
        "condition_occurrence": condition_occurrence(harmonize.build_pooled_diagnoses(spark, data_dir).distinct()),
        "observation": observation(pooled),
    }
    rows = []
    for name, df in facts.items():
        n = orphan_count(df, visits, "visit_occurrence_id")
        if n:
            log.warning("%s has %d visit ids absent from VISIT_OCCURRENCE", name, n)
        rows.append((name, n))
    return spark.createDataFrame(rows, "table string, n_orphans long")


def build_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every table that rests on the pooled data alone, by name, cast to its schema (not written).

    Stays, visits and medications, on which several tables rest, are written once.
    """
    vm, cm = _t(spark, data_dir, "variable_map"), _t(spark, data_dir, "code_map")
    pooled = materialize(spark, harmonize.build_pooled_stays(spark, data_dir), "pooled_stays")
    visits = materialize(spark, visit_occurrence(pooled), "cdm_visit_occurrence")
    meds = materialize(spark, drugs.build_harmonized_medications(spark, data_dir), "harmonized_medications")
    tables = {
        "person": person(pooled),
        "visit_occurrence": visits,
        "visit_detail": visit_detail(pooled),
        "death": death(pooled, visits),
        "observation": observation(pooled),
        "condition_occurrence": condition_occurrence(harmonize.build_pooled_diagnoses(spark, data_dir).distinct()),
        "measurement": measurement(harmonize.build_harmonized_measurements(spark, data_dir), visits, vm),
        "drug_exposure": drug_exposure(meds, visits, cm),
        "drug_strength": drug_strength(meds, cm),
        "care_site": care_site(pooled),
        "location": location(pooled),
        "source_to_concept_map": source_to_concept_map(vm, cm),
    }
    return {name: check_schema(df, name) for name, df in tables.items()}


def write_counted(df: DataFrame, path: str, key: str) -> tuple[int, int, set[int]]:
    """Write a table; returns its rows, those without ``key``, and the concepts in it.

    All three are taken while it is written, so no table is read again for
    them.  The concepts of a table are at most those of the registries.
    """
    seen = Observation()
    no_key = F.count_if(F.col(key).isNull()) if key in df.columns else F.lit(0).cast("long")
    concepts = [F.collect_set(F.col(c).cast("long")).alias(c) for c in concept_columns(df)]
    write_parquet(df.observe(seen, F.count(F.lit(1)).alias("n_rows"), no_key.alias("no_key"), *concepts), path)
    found = seen.get
    return found["n_rows"], found["no_key"], {i for c in concept_columns(df) for i in found[c] or ()}


def run_export_cdm(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   unfilled_schemas: dict[str, StructType] | None = None) -> DataFrame:
    """Write every CDM table into ``out_dir/<table>``; returns (table, n_rows, path)."""
    out_dir = out_dir or run_dir(spark, "cdm")
    summary, used = [], set()

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{out_dir}/{name}"
        n_rows, no_key, concepts = write_counted(df, path, f"{name}_id")
        summary.append((name, n_rows, path, no_key))
        used.update(concepts)
        return spark.read.schema(df.schema).parquet(path)

    written = {name: write(name, df) for name, df in build_tables(spark, data_dir).items()}
    # Eras join the written exposures, and observation periods span the written measurements.
    write("drug_era", check_schema(drug_era(written["drug_exposure"]), "drug_era"))
    write("observation_period", check_schema(observation_period(written["measurement"]), "observation_period"))
    ids = spark.createDataFrame([(i,) for i in sorted(used)], "concept_id long")
    concepts = write("concept", check_schema(concept(_t(spark, data_dir, "variable_map"), _t(spark, data_dir, "code_map"), ids), "concept"))
    write("domain", check_schema(domain(concepts), "domain"))
    for name in UNFILLED_TABLES:
        schema = (unfilled_schemas or {}).get(name) or UNFILLED_SCHEMAS[name]
        write_parquet(spark.createDataFrame([], schema), f"{out_dir}/{name}")
        summary.append((name, 0, f"{out_dir}/{name}", 0))
    report = spark.createDataFrame(summary, "table string, n_rows long, path string, no_key long")
    reject_rows(report.where("no_key > 0"), "tables with rows that have no key")
    return report.drop("no_key")


# What is checked in each table: the column of its main concept, and of its start and end.
CHECKED = {
    "person": ("gender_concept_id", None, None),
    "visit_occurrence": (None, "visit_start_datetime", "visit_end_datetime"),
    "death": (None, None, None),
    "observation": (None, "observation_datetime", None),
    "condition_occurrence": ("condition_concept_id", "condition_start_datetime", None),
    "measurement": ("measurement_concept_id", "measurement_datetime", None),
    "drug_exposure": ("drug_concept_id", "drug_exposure_start_datetime", "drug_exposure_end_datetime"),
}


def quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and failures of each check of each table in ``CHECKED``; failures don't stop the job.

    ``person``: the person is missing or unknown.  ``concept``: the concept is
    missing, 0 or negative.  ``interval``: the end is before the start.
    ``visit``: the visit is missing or unknown, or the row lies outside it.
    Persons and visits are first counted per id, or per id and time, so that
    only these counts are joined.
    """
    visits = tables["visit_occurrence"].select(
        "visit_occurrence_id", F.struct("visit_start_datetime", "visit_end_datetime").alias("visit"))
    persons = tables["person"].select("person_id", F.lit(True).alias("known"))
    results = []

    def add(name: str, check: str, rows: DataFrame, failed: Column, n: Column) -> None:
        results.append(rows.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
                                F.coalesce(F.sum(F.when(failed, n)), F.lit(0)).alias("n_failed")).select(
            F.lit(name).alias("table_name"), F.lit(check).alias("check_name"), "n_rows", "n_failed"))

    for name, (concept_id, start, end) in CHECKED.items():
        df, one, n = tables[name], F.lit(1).cast("long"), F.col("count")
        if concept_id:
            add(name, "concept", df, F.coalesce(F.col(concept_id) <= 0, F.lit(True)), one)
        if end:
            add(name, "interval", df, F.col(end) < F.col(start), one)
        if name != "person":
            add(name, "person", df.groupBy("person_id").count().join(persons, "person_id", "left"), F.col("known").isNull(), n)
        if start and name != "visit_occurrence":
            timed = df.groupBy("visit_occurrence_id", F.col(start).alias("at")).count().join(visits, "visit_occurrence_id", "left")
            outside = (F.col("at") < F.col("visit.visit_start_datetime")) | (F.col("at") > F.col("visit.visit_end_datetime"))
            add(name, "visit", timed, F.col("visit").isNull() | outside, n)
    return reduce(DataFrame.unionByName, results)


def run_cdm_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked tables and count what fails in them."""
    tables = {name: materialize(spark, df, f"cdm_{name}") for name, df in build_tables(spark, data_dir).items() if name in CHECKED}
    return materialize(spark, quality_checks(tables), "cdm_quality_checks")


# ------------------------------------- the same queries in DuckDB SQL, for tests


def md5_key_sql(prefix: int, text: str) -> str:
    """DuckDB form of :func:`wardflow.functions.keys.surrogate_key` over ``text``."""
    m = f"md5({text})"
    return (f"('{prefix}' || (((('0x' || substr({m}, 1, 16))::UBIGINT::HUGEINT % 1000000000000) * 73709551616"
            f" + ('0x' || substr({m}, 17, 16))::UBIGINT::HUGEINT) % 1000000000000)::VARCHAR)::BIGINT")


_POOLED = harmonize.POOLED_STAYS_SQL

PERSON_SQL = f"""
WITH p AS ({_POOLED}),
f AS (SELECT uniquepid, arg_min(sex, patient) AS sex, arg_min(raw_age, patient) AS raw_age FROM p GROUP BY 1)
SELECT {md5_key_sql(1, 'uniquepid')} AS person_id,
       CASE WHEN sex = 1.0 THEN 8507 WHEN sex = 0.0 THEN 8532 END::INTEGER AS gender_concept_id,
       trunc(2000 - raw_age)::INTEGER AS year_of_birth,
       make_timestamp(trunc(2000 - raw_age)::BIGINT, 1, 1, 0, 0, 0) AS birth_datetime,
       {md5_key_sql(7, "'US'")} AS location_id,
       uniquepid AS person_source_value, sex::VARCHAR AS gender_source_value
FROM f
"""

VISIT_OCCURRENCE_SQL = f"""
WITH p AS ({_POOLED})
SELECT {md5_key_sql(2, 'patient')} AS visit_occurrence_id, {md5_key_sql(1, 'uniquepid')} AS person_id,
       32037 AS visit_concept_id, DATE '2000-01-01' AS visit_start_date,
       TIMESTAMP '2000-01-01 00:00:00' AS visit_start_datetime,
       (TIMESTAMP '2000-01-01 00:00:00' + to_seconds(round_even(lengthofstay * 86400.0, 0)::BIGINT))::DATE AS visit_end_date,
       TIMESTAMP '2000-01-01 00:00:00' + to_seconds(round_even(lengthofstay * 86400.0, 0)::BIGINT) AS visit_end_datetime,
       44818518 AS visit_type_concept_id, MAP {PLACE_CONCEPTS}[origin] AS admitted_from_concept_id,
       MAP {PLACE_CONCEPTS}[discharge_location] AS discharged_to_concept_id, patient AS visit_source_value
FROM p
"""

DEATH_SQL = f"""
WITH v AS ({VISIT_OCCURRENCE_SQL}), p AS ({_POOLED}),
d AS (SELECT p.uniquepid, arg_min(v.visit_end_datetime, p.patient) AS t
      FROM p JOIN v ON v.visit_source_value = p.patient WHERE p.mortality = 1 GROUP BY 1)
SELECT {md5_key_sql(1, 'uniquepid')} AS person_id, t::DATE AS death_date, t AS death_datetime,
       32817 AS death_type_concept_id FROM d
"""

OBSERVATION_SQL = f"""
WITH p AS ({_POOLED}),
o AS (
  SELECT patient, uniquepid, 44804452 AS concept, 9448 AS unit, raw_age AS v,
         CASE WHEN raw_age > 0 AND raw_age <= 95
              THEN (ceil(raw_age / 5) * 5 - 5)::BIGINT || '-' || (ceil(raw_age / 5) * 5)::BIGINT END AS band FROM p
  UNION ALL
  SELECT patient, uniquepid, 3711521, 9529, raw_weight,
         CASE WHEN raw_weight <= 30 THEN '-inf-30.0' WHEN raw_weight > 145 THEN '145.0-inf'
              ELSE printf('%.1f-%.1f', ceil(raw_weight / 5) * 5 - 5, ceil(raw_weight / 5) * 5) END FROM p
  UNION ALL
  SELECT patient, uniquepid, 607590, 8582, raw_height,
         CASE WHEN raw_height <= 120 THEN '-inf-120.0' WHEN raw_height > 205 THEN '205.0-inf'
              ELSE printf('%.1f-%.1f', ceil(raw_height / 5) * 5 - 5, ceil(raw_height / 5) * 5) END FROM p
)
SELECT {md5_key_sql(1, 'uniquepid')} AS person_id, {md5_key_sql(2, 'patient')} AS visit_occurrence_id,
       concept::INTEGER AS observation_concept_id, TIMESTAMP '2000-01-01 05:00:00' AS observation_datetime,
       38000280 AS observation_type_concept_id, v AS value_as_number,
       CASE WHEN v IS NULL THEN NULL ELSE band END AS value_as_string, unit::INTEGER AS unit_concept_id
FROM o
"""

CONDITION_OCCURRENCE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({harmonize.POOLED_DIAGNOSES_SQL})),
g AS (SELECT uniquepid, diagnosis_source_value, diagnosis_start, min(patient) AS patient,
             arg_min(diagnosis_concept_id, patient) AS cid FROM d GROUP BY 1, 2, 3)
SELECT {md5_key_sql(1, 'uniquepid')} AS person_id, {md5_key_sql(2, 'patient')} AS visit_occurrence_id,
       cid::INTEGER AS condition_concept_id,
       (TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(diagnosis_start))::DATE AS condition_start_date,
       TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(diagnosis_start) AS condition_start_datetime,
       32817 AS condition_type_concept_id, diagnosis_source_value AS condition_source_value
FROM g
"""

MEASUREMENT_SQL = f"""
WITH h AS ({harmonize.HARMONIZED_MEASUREMENTS_SQL}), v AS ({VISIT_OCCURRENCE_SQL}),
c AS (SELECT blended, max(concept_id) AS cid, max(unit_concept_id) AS uid FROM variable_map GROUP BY 1)
SELECT v.person_id, {md5_key_sql(2, 'h.patient')} AS visit_occurrence_id,
       coalesce(c.cid, 0)::INTEGER AS measurement_concept_id,
       (TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(h.time))::DATE AS measurement_date,
       TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(h.time) AS measurement_datetime,
       h.value AS value_as_number, coalesce(c.uid, 0)::INTEGER AS unit_concept_id,
       h.variable AS measurement_source_value
FROM h LEFT JOIN v ON v.visit_source_value = h.patient LEFT JOIN c ON c.blended = h.variable
"""

DRUG_EXPOSURE_SQL = f"""
WITH m AS ({drugs.HARMONIZED_MEDICATIONS_SQL}), v AS ({VISIT_OCCURRENCE_SQL}),
k AS (SELECT variable, dose_unit, count(*) AS n FROM m WHERE dose_unit IS NOT NULL GROUP BY 1, 2),
u AS (SELECT variable, arg_min(dose_unit, (-n, dose_unit)) AS unit FROM k GROUP BY 1),
ing AS (SELECT source_label, arg_max(concept_id, pos) AS cid FROM code_map WHERE kind = 'ingredient' GROUP BY 1),
r AS (SELECT source_label, arg_max(concept_id, pos) AS cid FROM code_map WHERE kind = 'route' GROUP BY 1)
SELECT v.person_id, {md5_key_sql(2, 'm.patient')} AS visit_occurrence_id,
       coalesce(ing.cid, 0)::INTEGER AS drug_concept_id,
       TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(m.start) AS drug_exposure_start_datetime,
       TIMESTAMP '2000-01-01 00:00:00' + to_microseconds(m."end") AS drug_exposure_end_datetime,
       43542358 AS drug_type_concept_id,
       CASE WHEN m.dose_unit = u.unit THEN m.dose END AS quantity,
       r.cid::INTEGER AS route_concept_id, m.original_drugname AS drug_source_value
FROM m LEFT JOIN v ON v.visit_source_value = m.patient LEFT JOIN u ON u.variable = m.variable
LEFT JOIN ing ON ing.source_label = m.variable LEFT JOIN r ON r.source_label = m.route
"""

DRUG_STRENGTH_SQL = f"""
WITH m AS ({drugs.HARMONIZED_MEDICATIONS_SQL}),
k AS (SELECT variable, dose_unit, count(*) AS n FROM m WHERE dose_unit IS NOT NULL GROUP BY 1, 2),
u AS (SELECT variable, arg_min(dose_unit, (-n, dose_unit)) AS unit FROM k GROUP BY 1),
ing AS (SELECT source_label, arg_max(concept_id, pos) AS cid FROM code_map WHERE kind = 'ingredient' GROUP BY 1),
du AS (SELECT source_label, arg_max(concept_id, pos) AS cid FROM code_map WHERE kind = 'dose_unit' GROUP BY 1)
SELECT coalesce(ing.cid, 0)::INTEGER AS drug_concept_id, coalesce(ing.cid, 0)::INTEGER AS ingredient_concept_id,
       coalesce(du.cid, 0)::INTEGER AS amount_unit_concept_id, v.variable
FROM (SELECT DISTINCT variable FROM m) v LEFT JOIN u ON u.variable = v.variable
LEFT JOIN ing ON ing.source_label = v.variable LEFT JOIN du ON du.source_label = u.unit
"""

OBSERVATION_PERIOD_SQL = f"""
SELECT person_id, min(measurement_date) AS observation_period_start_date,
       max(measurement_date) AS observation_period_end_date, 32817 AS period_type_concept_id
FROM ({MEASUREMENT_SQL}) WHERE person_id IS NOT NULL GROUP BY 1
"""

CARE_SITE_SQL = f"""
WITH s AS (SELECT DISTINCT care_site, unit_type FROM ({_POOLED}))
SELECT {md5_key_sql(6, "coalesce(care_site::VARCHAR, '') || coalesce(unit_type, '')")} AS care_site_id,
       unit_type AS care_site_name, care_site::VARCHAR AS care_site_source_value,
       {md5_key_sql(7, "'US'")} AS location_id
FROM s
"""

LOCATION_SQL = f"""
WITH c AS (SELECT DISTINCT CASE source_dataset WHEN 'mimic3' THEN 'US' WHEN 'mimic4' THEN 'US' WHEN 'eicu' THEN 'US'
                                               WHEN 'amsterdam' THEN 'NL' WHEN 'hirid' THEN 'CH' END AS country
           FROM ({_POOLED}))
SELECT {md5_key_sql(7, "country")} AS location_id, country AS country_source_value,
       CASE country WHEN 'US' THEN 4330442 WHEN 'NL' THEN 4320169 WHEN 'CH' THEN 4330427 END AS country_concept_id
FROM c WHERE country IS NOT NULL
"""

SOURCE_TO_CONCEPT_MAP_SQL = """
SELECT DISTINCT source_code, 0 AS source_concept_id, target::INTEGER AS target_concept_id,
       DATE '2000-01-01' AS valid_start_date, DATE '2099-12-31' AS valid_end_date
FROM (SELECT blended AS source_code, concept_id AS target FROM variable_map
      UNION ALL SELECT source_label, concept_id FROM code_map WHERE kind = 'ingredient'
      UNION ALL SELECT * FROM (VALUES ('age', 44804452), ('weight', 3711521), ('height', 607590)) t(a, b))
WHERE target IS NOT NULL
"""


def _checks_sql() -> str:
    """:func:`quality_checks` over the SQL of each table."""
    sql = {"person": PERSON_SQL, "visit_occurrence": VISIT_OCCURRENCE_SQL, "death": DEATH_SQL, "observation": OBSERVATION_SQL,
           "condition_occurrence": CONDITION_OCCURRENCE_SQL, "measurement": MEASUREMENT_SQL, "drug_exposure": DRUG_EXPOSURE_SQL}
    parts = []
    for name, (concept_id, start, end) in CHECKED.items():
        checks = {"concept": f"coalesce({concept_id} <= 0, true)"} if concept_id else {}
        if end:
            checks["interval"] = f"{end} < {start}"
        if name != "person":
            checks["person"] = "person_id IS NULL OR person_id NOT IN (SELECT person_id FROM t_person)"
        if start and name != "visit_occurrence":
            checks["visit"] = (f"NOT EXISTS (FROM t_visit_occurrence v WHERE v.visit_occurrence_id = t.visit_occurrence_id"
                               f" AND coalesce(t.{start} >= v.visit_start_datetime AND t.{start} <= coalesce(v.visit_end_datetime, t.{start}), true))")
        parts += [f"SELECT '{name}' AS table_name, '{check}' AS check_name, count(*) AS n_rows, count(*) FILTER ({failed}) AS n_failed"
                  f" FROM t_{name} t" for check, failed in checks.items()]
    tables = ", ".join(f"t_{name} AS MATERIALIZED ({query})" for name, query in sql.items())
    return f"WITH {tables} {' UNION ALL '.join(parts)}"


QUALITY_CHECKS_SQL = _checks_sql()
