"""CDM tables and cohort profiles against their SQL statements."""

import datetime as dt
import statistics

import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import cdm, profile

CASES = [
    (cdm.build_person, cdm.PERSON_SQL, ["person_id", "gender_concept_id", "year_of_birth", "birth_datetime",
                                        "person_source_value", "gender_source_value"]),
    (cdm.build_visits, cdm.VISIT_OCCURRENCE_SQL, ["visit_occurrence_id", "person_id", "visit_concept_id",
                                                  "visit_start_date", "visit_start_datetime", "visit_end_date",
                                                  "visit_end_datetime", "visit_type_concept_id", "admitted_from_concept_id",
                                                  "discharged_to_concept_id", "visit_source_value"]),
    (cdm.run_cdm_death, cdm.DEATH_SQL, ["person_id", "death_date", "death_datetime"]),
    (cdm.run_cdm_observation, cdm.OBSERVATION_SQL, ["person_id", "visit_occurrence_id", "observation_concept_id",
                                                    "observation_datetime", "observation_type_concept_id",
                                                    "value_as_number", "value_as_string", "unit_concept_id"]),
    (cdm.run_cdm_condition_occurrence, cdm.CONDITION_OCCURRENCE_SQL,
     ["person_id", "visit_occurrence_id", "condition_concept_id", "condition_start_date",
      "condition_start_datetime", "condition_type_concept_id", "condition_source_value"]),
    (cdm.build_measurement, cdm.MEASUREMENT_SQL, ["person_id", "visit_occurrence_id", "measurement_concept_id",
                                                  "measurement_date", "measurement_datetime", "value_as_number",
                                                  "unit_concept_id", "measurement_source_value"]),
    (cdm.build_drug_exposure, cdm.DRUG_EXPOSURE_SQL, ["person_id", "visit_occurrence_id", "drug_concept_id",
                                                      "drug_exposure_start_datetime", "drug_exposure_end_datetime",
                                                      "drug_type_concept_id", "quantity", "route_concept_id",
                                                      "drug_source_value"]),
    (cdm.build_drug_strength, cdm.DRUG_STRENGTH_SQL, None),
    (cdm.run_cdm_observation_period, cdm.OBSERVATION_PERIOD_SQL,
     ["person_id", "observation_period_start_date", "observation_period_end_date", "period_type_concept_id"]),
    (cdm.run_cdm_care_site, cdm.CARE_SITE_SQL, ["care_site_id", "care_site_name", "care_site_source_value"]),
    (cdm.run_cdm_source_to_concept_map, cdm.SOURCE_TO_CONCEPT_MAP_SQL, None),
    (cdm.run_cdm_location, cdm.LOCATION_SQL, None),
    (cdm.run_cdm_quality_checks, cdm.QUALITY_CHECKS_SQL, None),
    (profile.build_cohort_summary, profile.COHORT_SUMMARY_SQL, None),
    (profile.build_category_shares, profile.CATEGORY_SHARES_SQL, None),
    (profile.build_los_by_category, profile.LOS_BY_CATEGORY_SQL, None),
    (profile.build_completeness, profile.COMPLETENESS_SQL, None),
    (profile.build_measurement_frequency, profile.MEASUREMENT_FREQUENCY_SQL, None),
    (profile.build_drug_prevalence, profile.DRUG_PREVALENCE_SQL, None),
    (profile.build_format_summary, profile.FORMAT_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql, cols):
    for d in (sf001, odd_dir):
        assert_same_rows(job(spark, d), d, sql, columns=cols, digits=8) >= 0


def test_cdm_keys_are_unique(spark, sf001):
    for job, key in ((cdm.run_cdm_person, "person_id"), (cdm.run_cdm_visit_occurrence, "visit_occurrence_id"),
                     (cdm.run_cdm_condition_occurrence, "condition_occurrence_id"),
                     (cdm.run_cdm_observation_period, "observation_period_id")):
        df = job(spark, sf001)
        assert df.count() == df.select(key).distinct().count(), key


def test_no_orphan_visits(spark, sf001):
    rows = {r["table"]: r["n_orphans"] for r in cdm.build_orphan_keys(spark, sf001).collect()}
    assert set(rows) == {"measurement", "drug_exposure", "condition_occurrence", "observation"}
    assert rows["observation"] == 0


def test_export_writes_every_table_with_its_schema(spark, sf0001, tmp_path):
    out = str(tmp_path / "cdm")
    summary = {r["table"]: r["n_rows"] for r in cdm.run_export_cdm(spark, sf0001, out_dir=out).collect()}
    assert set(summary) == set(cdm.FILLED_TABLES) | set(cdm.UNFILLED_TABLES)
    for name, schema in cdm.CDM_SCHEMAS.items():
        written = spark.read.parquet(f"{out}/{name}")
        assert [(f.name, f.dataType) for f in written.schema.fields] == \
            [(f.name, f.dataType) for f in schema.fields], name
    for name in cdm.UNFILLED_TABLES:
        assert summary[name] == 0
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == [f.name for f in cdm.UNFILLED_SCHEMAS[name].fields], name
    for name in cdm.FILLED_TABLES:
        assert summary[name] == spark.read.parquet(f"{out}/{name}").count() > 0, name
    used = {i for name in cdm.CDM_SCHEMAS if name not in ("concept", "domain") for row in (
        spark.read.parquet(f"{out}/{name}").select([c for c in cdm.CDM_SCHEMAS[name].names if c.endswith("concept_id")]).distinct().collect())
        for i in row if i}
    listed = {r.concept_id for r in spark.read.parquet(f"{out}/concept").collect()}
    assert listed <= used


def test_checks_count_each_kind_of_failure(spark):
    day = [dt.datetime(2000, 1, d) for d in range(1, 9)]
    rows = {
        "person": [(1, 8507), (2, None), (3, 0)],
        "visit_occurrence": [(10, 1, day[1], day[5]), (11, 9, day[3], day[1]), (12, None, day[1], None)],
        "death": [(1,), (7,)],
        "observation": [(1, 10, day[1]), (1, 10, day[1]), (1, 10, day[0]), (1, 99, day[1]), (None, None, None)],
        "condition_occurrence": [(1, 10, 5, day[6])],
        "measurement": [(1, 12, -1, day[7]), (1, 12, 5, None)],
        "drug_exposure": [(1, 10, 0, day[5], day[6]), (1, 10, 3, day[4], day[3])],
    }
    columns = {
        "person": "person_id long, gender_concept_id int",
        "visit_occurrence": "visit_occurrence_id long, person_id long, visit_start_datetime timestamp, visit_end_datetime timestamp",
        "death": "person_id long",
        "observation": "person_id long, visit_occurrence_id long, observation_datetime timestamp",
        "condition_occurrence": "person_id long, visit_occurrence_id long, condition_concept_id int, condition_start_datetime timestamp",
        "measurement": "person_id long, visit_occurrence_id long, measurement_concept_id int, measurement_datetime timestamp",
        "drug_exposure": ("person_id long, visit_occurrence_id long, drug_concept_id int, drug_exposure_start_datetime timestamp, "
                          "drug_exposure_end_datetime timestamp"),
    }
    got = cdm.quality_checks({n: spark.createDataFrame(r, columns[n]) for n, r in rows.items()}).collect()
    assert {(r.table_name, r.check_name): (r.n_rows, r.n_failed) for r in got} == {
        ("person", "concept"): (3, 2), ("visit_occurrence", "interval"): (3, 1), ("visit_occurrence", "person"): (3, 2),
        ("death", "person"): (2, 1), ("observation", "person"): (5, 1), ("observation", "visit"): (5, 3),
        ("condition_occurrence", "concept"): (1, 0), ("condition_occurrence", "person"): (1, 0), ("condition_occurrence", "visit"): (1, 1),
        ("measurement", "concept"): (2, 1), ("measurement", "person"): (2, 0), ("measurement", "visit"): (2, 0),
        ("drug_exposure", "concept"): (2, 1), ("drug_exposure", "interval"): (2, 1), ("drug_exposure", "person"): (2, 0),
        ("drug_exposure", "visit"): (2, 0)}


def test_deviation_of_close_frequencies_and_stays_without_readings(spark):
    spread = [k / 1000 for k in range(10)]
    stays = spark.createDataFrame([(f"s-{k}", "s", 1 / (1e6 + d)) for k, d in enumerate(spread)], "patient string, source_dataset string, lengthofstay double")
    readings = spark.createDataFrame([(f"s-{k}", "every", 5) for k in range(10)] + [("s-0", "one", 5)], "patient string, variable string, time long")
    registry = spark.createDataFrame([("every", "a"), ("one", "b"), ("none", "c")], "blended string, categories string")
    got = {r.name: r.per_day_sd for r in profile.measurement_frequency(readings, stays, registry).where("level = 'variable'").collect()}
    assert got["every"] == pytest.approx(statistics.stdev(spread), rel=1e-6)
    assert got["one"] == pytest.approx(statistics.stdev([1e6] + [0] * 9), rel=1e-9) and got["none"] == 0
