"""Extraction steps against their SQL statements, on normal and odd rows."""

import pytest

from tests.oracle import assert_same_rows
from wardflow.plans import mimic4

CASES = [
    (mimic4.build_stay_labels, mimic4.STAY_LABELS_SQL),
    (mimic4.build_stay_flat, mimic4.STAY_FLAT_SQL),
    (mimic4.build_chart_events, mimic4.CHART_EVENTS_SQL),
    (mimic4.build_lab_events, mimic4.LAB_EVENTS_SQL),
    (mimic4.build_drug_inputs, mimic4.DRUG_INPUTS_SQL),
    (mimic4.build_med_orders, mimic4.MED_ORDERS_SQL),
    (mimic4.build_diagnoses, mimic4.DIAGNOSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, job, sql):
    for d in (sf001, odd_dir):
        assert_same_rows(job(spark, d), d, sql) >= 0
