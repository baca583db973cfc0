"""Harmonization, drug mapping and pooling against their SQL statements."""

import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import drugs, harmonize

CASES = [
    (drugs.build_drug_map, drugs.DRUG_MAP_SQL),
    (drugs.build_label_prevalence, drugs.LABEL_PREVALENCE_SQL),
    (drugs.build_rank_prevalence, drugs.RANK_PREVALENCE_SQL),
    (drugs.build_dominant_unit, drugs.DOMINANT_UNIT_SQL),
    (drugs.build_harmonized_medications, drugs.HARMONIZED_MEDICATIONS_SQL),
    (drugs.build_route_concepts, drugs.ROUTE_CONCEPTS_SQL),
    (drugs.build_infusion_units, drugs.INFUSION_UNITS_SQL),
    (drugs.build_mapping_coverage, drugs.MAPPING_COVERAGE_SQL),
    (drugs.build_mapping_catalog, drugs.MAPPING_CATALOG_SQL),
    (harmonize.build_harmonized_measurements, harmonize.HARMONIZED_MEASUREMENTS_SQL),
    (harmonize.build_pooled_stays, harmonize.POOLED_STAYS_SQL),
    (harmonize.build_pooled_diagnoses, harmonize.POOLED_DIAGNOSES_SQL),
    (harmonize.build_harmonized_los, harmonize.HARMONIZED_LOS_SQL),
    (harmonize.build_observed_variables, harmonize.OBSERVED_VARIABLES_SQL),
    (harmonize.build_median_impute, harmonize.MEDIAN_IMPUTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same_rows(job(spark, d), d, sql) >= 0
