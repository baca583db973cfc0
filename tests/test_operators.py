"""Operators without a SQL statement, on small rows built here, against exact expectations."""

import collections
import glob
import hashlib
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardflow.functions.keys import row_fingerprint, surrogate_key
from wardflow.operators.audit import AuditError, duplicate_audit, null_audit, orphan_count
from wardflow.operators.reshape import long_to_wide
from wardflow.operators.sampling import shard_stays, stratified_sample
from wardflow.plans import harmonize, panel
from wardflow.plans.drugs import mapping_record
from wardflow.sources.sinks import write_by_stay


def test_surrogate_key_is_prefix_then_md5_mod_10_12(spark):
    keys = ["mimic4-30000001", "", "Ünïcode-1", "x" * 500]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(surrogate_key(2, F.col("k"))).collect()]
    expected = [int("2" + str(int(hashlib.md5(k.encode()).hexdigest(), 16) % 10**12)) for k in keys]
    assert got == expected
    assert got[0] == 2667576291447


def test_row_fingerprint_equal_rows_equal_and_nulls_placed(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", "b")], "x string, y string")
    fps = [r[0] for r in df.select(row_fingerprint(F.col("x"), F.col("y"))).collect()]
    assert fps[0] == fps[2] and len({fps[0], fps[1], fps[3]}) == 3
    assert all(0 <= f < 2**63 for f in fps)


def test_one_hot_folds_rare_levels_and_null_is_a_level(spark):
    rows = [(f"p{i}", "MICU" if i < 5 else ("CCU" if i < 7 else None)) for i in range(9)]
    df = spark.createDataFrame(rows, "patient string, unit string")
    got = harmonize.one_hot_rare(df, ["unit"], min_count=2)
    assert sorted(c for c in got.columns if c != "patient") == ["unit_CCU", "unit_MICU", "unit_nan"]
    rare = harmonize.one_hot_rare(df, ["unit"], min_count=3)
    assert sorted(c for c in rare.columns if c != "patient") == ["unit_MICU", "unit_misc"]
    for r in rare.collect():
        assert r["unit_MICU"] + r["unit_misc"] == 1


def test_audits_raise_on_what_they_guard(spark):
    df = spark.createDataFrame([("a", 1.0), (None, float("nan")), ("b", None)], "k string, v double")
    report = {r["column"]: r["n_null"] for r in null_audit(df, (), raise_on_missing=False).collect()}
    assert report == {"k": 1, "v": 2}
    with pytest.raises(AuditError):
        null_audit(df, ("k",))
    dup = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    assert [tuple(r) for r in duplicate_audit(dup, "k").collect()] == [("x", 2)]
    with pytest.raises(AuditError):
        duplicate_audit(dup, "k", raise_on_duplicates=True)


def test_stratified_sample_takes_exactly_n_per_group_reproducibly(spark):
    rows = [(f"a-{i}", "a") for i in range(300)] + [(f"b-{i}", "b") for i in range(7)]
    df = spark.createDataFrame(rows + rows[:10], "patient string, source_dataset string")
    first = stratified_sample(df, 20, seed=5)
    picked = collections.Counter(r["source_dataset"] for r in first.select("patient", "source_dataset")
                                 .distinct().collect())
    assert picked == {"a": 20, "b": 7}
    # Repeated rows of a chosen stay are all kept.
    chosen = {r["patient"] for r in first.collect()}
    assert first.count() == 27 + sum(1 for p, _ in rows[:10] if p in chosen)
    assert first.columns == df.columns
    again = {r["patient"] for r in stratified_sample(df, 20, seed=5).collect()}
    other = {r["patient"] for r in stratified_sample(df, 20, seed=6).collect()}
    assert again == chosen and other != again


def test_shards_are_stable_and_balanced(spark):
    stays = spark.range(64_000).withColumnRenamed("id", "stay_id")
    counts = collections.Counter(r["shard"] for r in shard_stays(stays, 64).collect())
    assert set(counts) == set(range(64))
    assert all(0.8 * 1000 <= c <= 1.2 * 1000 for c in counts.values())
    few = spark.createDataFrame([(5,), (77,)], "stay_id long")
    assert {r[0]: r[1] for r in shard_stays(few, 64).collect()} == \
        {r[0]: r[1] for r in shard_stays(stays.where("stay_id in (5, 77)"), 64).collect()}


def test_write_by_stay_keeps_each_stay_in_one_sorted_shard(spark, tmp_path):
    rows = [(s, t, "hr", float(t)) for s in range(40) for t in (3, 1, 2)] + [(7, t, "hr", 0.0) for t in range(500)]
    df = spark.createDataFrame(rows, "stay_id long, time long, variable string, value double")
    out = str(tmp_path / "by_stay")
    write_by_stay(df, out, n_shards=8, n_files=6)
    seen = {}
    for path in glob.glob(os.path.join(out, "shard=*", "*.parquet")):
        shard = int(path.split("shard=")[1].split(os.sep)[0])
        t = pq.read_table(path).to_pydict()
        keys = list(zip(t["stay_id"], t["time"]))
        assert keys == sorted(keys)
        for s in t["stay_id"]:
            assert seen.setdefault(s, shard) == shard
    assert len(seen) == 40
    assert spark.read.parquet(out).count() == len(rows)


def test_clean_panel_clips_then_fills_like_a_brute_force(spark):
    import numpy as np
    vals = [1.0, 2.0, 3.0, 4.0, 1000.0, None, None, -500.0, 2.5, None]
    rows = [("s1" if i < 6 else "s2", i, 0.0, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "patient string, time long, hour double, x double")
    cleaned, stats = panel.clean_panel(df, ["x"])
    present = np.array([v for v in vals if v is not None])
    lo, m, hi = (float(np.quantile(present, q)) for q in (0.05, 0.5, 0.95))
    low, high = m - 4 * (m - lo), m + 4 * (hi - m)
    clipped = [None if v is None else min(max(v, low), high) for v in vals]
    expected, last = {}, {}
    for (p, t, _, _), v in zip(rows, clipped):
        last[p] = v if v is not None else last.get(p)
        expected[(p, t)] = last[p]
    got = {(r["patient"], r["time"]): r["x"] for r in cleaned.collect()}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k]) if expected[k] is not None else got[k] is None
    assert [tuple(r)[1:] for r in stats.collect()] == [pytest.approx((lo, m, hi))]


def test_pivot_averages_values_of_one_instant_and_keeps_unseen_columns(spark):
    rows = [(1, 0, "a", 1.0), (1, 0, "a", 3.0), (1, 0, "b", 5.0), (1, 9, "b", 7.0), (2, 0, "other", 1.0)]
    df = spark.createDataFrame(rows, "stay_id long, time long, variable string, value double")
    got = long_to_wide(df, ["stay_id", "time"], ["a", "b", "c"])
    assert got.columns == ["stay_id", "time", "a", "b", "c"]
    assert sorted(map(tuple, got.collect())) == [(1, 0, 2.0, 5.0, None), (1, 9, None, 7.0, None), (2, 0, None, None, None)]


def test_mapping_record_lists_labels_by_source(spark):
    rows = [("inputs", "b", "x", 7), ("inputs", "B", "x", 7), ("orders", "c", "x", 7), ("orders", "c", "y", 0)]
    df = spark.createDataFrame(rows, "source string, label string, ingredient string, concept_id long")
    got = {r.ingredient: (r.concept_id, r.labels) for r in mapping_record(df).collect()}
    assert got == {"x": (7, {"inputs": ["B", "b"], "orders": ["c"]}), "y": (0, {"orders": ["c"]})}


def test_orphans_are_distinct_known_keys_without_parent(spark):
    facts = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k long")
    assert orphan_count(facts, spark.createDataFrame([(1,)], "k long"), "k") == 2
