"""Plan shape and partitioning-independence of the main jobs."""

import math

import pytest

from wardflow.plans import cdm, drugs, harmonize, mimic4, panel, profile

JOBS = [
    mimic4.build_chart_events, mimic4.build_stay_flat, harmonize.build_harmonized_measurements,
    harmonize.build_pooled_stays, drugs.build_drug_map, drugs.build_harmonized_medications,
    panel.build_hourly_panel, panel.build_format_wide, panel.build_fit_quantiles, cdm.build_measurement,
    cdm.build_drug_exposure, profile.build_cohort_summary, profile.build_value_density,
    harmonize.build_stratified_sample,
]
PYTHON_NODES = ("EvalPython", "PythonUDF", "InPandas", "FlatMapGroupsInPandas", "MapInArrow")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plans_stay_in_the_jvm(spark, sf0001, job, capsys):
    job(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    assert not [n for n in PYTHON_NODES if n in plan]


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [panel.build_hourly_panel, panel.build_fit_quantiles, harmonize.build_stratified_sample,
                                 harmonize.build_pooled_stays, drugs.build_drug_map, profile.build_cohort_summary],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf0001, job):
    conf = spark.conf
    old = {k: conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(job(spark, sf0001))
        conf.set("spark.sql.shuffle.partitions", "13")
        conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
        many = _rows(job(spark, sf0001))
    finally:
        for k, v in old.items():
            conf.set(k, v)
    assert few == many and few
