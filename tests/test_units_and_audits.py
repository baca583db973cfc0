"""Unit rules of every source, checks that report all bad rows, and the export's concepts, domains and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wardflow.functions import codes
from wardflow.operators.audit import AuditError, duplicate_audit
from wardflow.plans import cdm, drugs, harmonize, mimic4, profile
from wardflow.sources.landing import land_csv
from wardflow.sources.registry import load_registry

US = {"calcium": (8.0, 2.0), "magnesium": (2.0, 0.822), "blood_glucose": (100.0, 5.55), "creatinine": (1.0, 88.4),
      "bilirubine": (1.0, 17.39), "albumin": (4.0, 40.0), "blood_urea_nitrogen": (10.0, 3.57), "phosphate": (3.0, 0.969)}
EXPECTED = {
    "mimic3": {**US, "temperature": (98.6, 37.0), "hemoglobin": (9.0, 9.0)},
    "mimic4": {**US, "temperature": (98.6, 37.0), "heart_rate": (80.0, 80.0)},
    "eicu": {**US, "temperature": (98.6, 37.0)},
    "amsterdam": {"hemoglobin": (10.0, 16.13), "O2_arterial_saturation": (0.9, 90.0), "tidal_volume_setting": (0.5, 500.0),
                  "temperature": (37.0, 37.0), "blood_glucose": (5.5, 5.5)},
    "hirid": {"hemoglobin": (9.0, 90.0), "temperature": (37.0, 37.0)},
}


def test_each_source_is_converted_by_its_own_rules(spark):
    rows = [(s, v, raw, want) for s, rules in EXPECTED.items() for v, (raw, want) in rules.items()]
    rows += [("eicu", "temperature", 37.0, 37.0), ("amsterdam", "tidal_volume_setting", 450.0, 450.0)]
    df = spark.createDataFrame(rows, "source string, variable string, raw double, want double")
    got = df.select("want", codes.convert_pooled_measurement(F.col("source"), F.col("variable"), F.col("raw")).alias("got"))
    assert all(abs(r.got - r.want) < 1e-9 for r in got.collect())


def test_unknown_sources_have_no_units(spark):
    with pytest.raises(ValueError, match="other"):
        codes.convert_measurement("other", F.lit("calcium"), F.lit(1.0))
    df = spark.createDataFrame([("other", 1.0)], "source string, v double")
    with pytest.raises(Exception, match="no unit rules for source other"):
        df.select(codes.convert_pooled_measurement(F.col("source"), F.lit("calcium"), F.col("v"))).collect()


def test_amsterdam_temperatures_stay_celsius(spark):
    events = spark.createDataFrame([(1, 0, "T", 37.0)], "stay_id long, time long, variable string, value double")
    names = spark.createDataFrame([("T", "temperature")], "source_label string, blended string")
    assert harmonize.harmonize_measurements(events, names, "amsterdam").first()["value"] == 37.0


def test_all_repeated_keys_are_listed(spark):
    keys = spark.range(50).select((F.col("id") % 25).alias("k"))
    with pytest.raises(AuditError, match="25 repeated values of k, listed in ") as error:
        duplicate_audit(keys, "k", raise_on_duplicates=True)
    assert spark.read.parquet(str(error.value).rpartition(" listed in ")[2]).count() == 25


def test_registry_rejects_averages_of_text(spark):
    rows = spark.createDataFrame([("mode", "Mode", "mean", 0, None, None, 1, 1)], "blended string, source_label string, agg_method "
                                 "string, is_numeric int, user_min double, user_max double, concept_id long, unit_concept_id long")
    with pytest.raises(AuditError, match="1 non-numeric variables"):
        load_registry(rows)


def test_line_breaks_in_quoted_values_round_trip(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,"two\nlines"\n2,"x ""y"""\n')
    landed = land_csv(spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), "a long, b string")
    assert {r.a: r.b for r in landed.collect()} == {1: "two\nlines", 2: 'x "y"'}


def test_oldest_patients_get_one_age(spark):
    df = spark.sql("SELECT date'2000-06-01' AS now, explode(array(date'1950-01-01', date'1905-01-01', date'1700-01-01')) AS born")
    assert [r[0] for r in df.select(codes.derive_age(F.col("born"), F.col("now"))).collect()] == [50.0, 90.0, 90.0]


def test_rare_levels_fold_into_one(spark):
    df = spark.createDataFrame([(k, "a" if k < 6 else f"r{k}", "same") for k in range(9)], "patient long, x string, y string")
    got = harmonize.one_hot_rare(df, ["x", "y"], min_count=3)
    assert got.columns == ["patient", "x_a", "x_misc", "y_same"]
    assert got.where("x_misc").count() == 3


@pytest.mark.parametrize(("job", "sql"), [
    (mimic4.run_extract_output_events, mimic4.OUTPUT_EVENTS_SQL), (mimic4.build_fluid_balance, mimic4.FLUID_BALANCE_SQL),
    (cdm.run_cdm_domain, cdm.DOMAIN_SQL),
    (drugs.run_expand_brands, drugs.EXPAND_BRANDS_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_its_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), data, sql, digits=6)


def test_export_lists_every_concept_and_domain_it_uses(spark, sf0001):
    paths = {r.table: r.path for r in cdm.run_export_cdm(spark, sf0001).collect()}
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    listed = {r[0] for r in tables["concept"].select("concept_id").collect()}
    for name in ("person", "visit_occurrence", "measurement", "drug_exposure", "observation", "condition_occurrence", "location"):
        for column in (c for c in tables[name].columns if c.endswith("concept_id")):
            used = {r[0] for r in tables[name].select(column).distinct().collect()} - {None, 0}
            assert used - listed <= {-1}, (name, column)
    domains = {r[0] for r in tables["domain"].select("domain_id").collect()}
    assert {r[0] for r in tables["concept"].select("domain_id").distinct().collect()} <= domains


def test_a_table_without_its_key_is_rejected(spark):
    with pytest.raises(AuditError, match="person_id"):
        cdm.check_schema(spark.createDataFrame([(1,)], "year_of_birth int"), "person")


def test_drug_eras_bridge_short_gaps(spark):
    rows = [(1, 5, "2031-01-01", "2031-01-03"), (1, 5, "2031-01-02", "2031-01-02"), (1, 5, "2031-01-06", "2031-01-07"),
            (1, 5, "2031-02-06", "2031-02-06"), (1, 5, "2031-03-09", "2031-03-09"), (1, 0, "2031-01-01", "2031-01-01"),
            (None, 5, "2031-01-01", "2031-01-01")]
    df = spark.createDataFrame(rows, "person_id long, drug_concept_id int, s string, e string").select(
        "person_id", "drug_concept_id", F.to_timestamp_ntz("s").alias("drug_exposure_start_datetime"),
        F.to_timestamp_ntz("e").alias("drug_exposure_end_datetime"))
    got = sorted((str(r.drug_era_start_date), str(r.drug_era_end_date), r.drug_exposure_count, r.gap_days)
                 for r in cdm.drug_era(df).collect())
    assert got == [("2031-01-01", "2031-02-06", 4, 31), ("2031-03-09", "2031-03-09", 1, 0)]


def test_hourly_trends_weigh_readings(spark):
    rows = [("a", "s-1", "x", 0, 10.0), ("a", "s-1", "x", 5, 20.0), ("a", "s-2", "x", 9, 60.0), ("a", "s-2", "x", 3_600_000_000, 1.0),
            ("a", "s-2", "x", -1, 7.0)]
    df = spark.createDataFrame(rows, "source_dataset string, patient string, variable string, time long, value double")
    got = {r.hour: (r.mean_value, r.n_stays, r.n_readings) for r in profile.hourly_trends(df).collect()}
    assert got == {0: (30.0, 2, 3), 1: (1.0, 1, 1)}
