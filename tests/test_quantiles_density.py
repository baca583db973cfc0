"""Exact quantiles and kernel densities against brute-force numpy versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.operators.quantiles import exact_quantiles, fit_quantiles
from wardflow.plans import harmonize, profile


def _values(spark, rows):
    return spark.createDataFrame(rows, "g string, v double, w long")


def test_exact_quantiles_match_numpy_with_odd_rows(spark):
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows, with many repeats of a few values.
    rows += [("hot", float(rng.choice([1, 2, 2, 3, 50])), 1) for _ in range(3000)]
    rows += [("hot", rng.gauss(10, 3), 1) for _ in range(1000)]
    rows += [("one", 4.0, 1), ("pair", 1.0, 1), ("pair", 2.0, 1)]
    # NULL and NaN values are ignored; a group holding only them gives no row.
    rows += [("hot", None, 1), ("hot", float("nan"), 1), ("empty", None, 1), ("empty", float("nan"), 1)]
    df = _values(spark, rows)
    probs = {"p0": 0.0, "p1": 0.01, "p5": 0.05, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {"hot", "one", "pair"}
    for g in got:
        vals = np.array([v for k, v, _ in rows if k == g and v is not None and not math.isnan(v)])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12), (g, name)


@pytest.mark.parametrize("rows_per_bucket", [7, 50, 10_000])
def test_bucketed_ranks_agree_with_whole_group_ranks(spark, rows_per_bucket):
    rng = random.Random(11)
    # One hot group cut into many buckets, a small one ranked whole, and a NULL group key.
    rows = [("hot", float(rng.randint(0, 400)), rng.choice([1, 1, 2, 5])) for _ in range(2000)]
    rows += [("small", float(v), 1) for v in (3, 1, 2)] + [(None, float(v), 1) for v in range(60)]
    df = _values(spark, rows)
    probs = {"p1": 0.01, "p33": 0.33, "p50": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, weight_col="w",
                                                rows_per_bucket=rows_per_bucket).collect()}
    assert set(got) == {"hot", "small", None}
    for g in got:
        vals = np.repeat([v for k, v, _ in rows if k == g], [w for k, _, w in rows if k == g])
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12), (g, name)


def test_weighted_quantiles_equal_repeated_rows(spark):
    weighted = _values(spark, [("a", 1.0, 3), ("a", 5.0, 1), ("a", 2.0, 2), ("a", 7.0, 0)])
    repeated = _values(spark, [("a", 1.0, 1)] * 3 + [("a", 5.0, 1)] + [("a", 2.0, 1)] * 2)
    probs = {"q": 0.3, "m": 0.5, "t": 0.9}
    a = exact_quantiles(weighted, ["g"], "v", probs, weight_col="w").first()
    b = exact_quantiles(repeated, ["g"], "v", probs).first()
    for name in probs:
        assert a[name] == pytest.approx(b[name])


def test_fit_quantiles_examples(spark):
    df = spark.createDataFrame([("x", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("y", 10.0)] * 4,
                               "variable string, value double")
    got = {r["variable"]: (r["lo"], r["m"], r["hi"]) for r in fit_quantiles(df).collect()}
    assert got["x"] == pytest.approx((1.2, 3.0, 80.8))
    assert got["y"] == pytest.approx((5.0, 10.0, 20.0))


def _brute_density(values, lo, hi, points):
    kept = np.array([v for v in values if lo <= v <= hi])
    if len(kept) < 2 or kept.std(ddof=1) == 0:
        return None
    bw = 1.06 * kept.std(ddof=1) * len(kept) ** -0.2
    xs = np.linspace(lo, hi, points)
    dens = np.exp(-0.5 * ((xs[:, None] - kept[None, :]) / bw) ** 2).sum(axis=1)
    return xs, dens / (len(kept) * bw * math.sqrt(2 * math.pi))


def test_value_density_matches_brute_force(spark, sf0001):
    readings = harmonize.build_harmonized_measurements(spark, sf0001)
    got = profile.value_density(readings, points=50).collect()
    pdf = readings.select("patient", "variable", "value").toPandas()
    pdf["source"] = pdf["patient"].str.split("-").str[0]
    pdf = pdf[pdf["value"].notna()]
    by_key = {}
    for r in got:
        by_key.setdefault((r["source_dataset"], r["variable"]), []).append((r["x"], r["density"]))
    expected_keys = set()
    for variable, g in pdf.groupby("variable"):
        lo, hi = np.quantile(g["value"], 0.01), np.quantile(g["value"], 0.99)
        for source, gs in g.groupby("source"):
            brute = _brute_density(gs["value"].tolist(), lo, hi, 50)
            if brute is None:
                continue
            expected_keys.add((source, variable))
            xs, dens = brute
            rows = sorted(by_key[(source, variable)])
            assert len(rows) == 50
            assert [x for x, _ in rows] == pytest.approx(list(xs), rel=1e-9, abs=1e-9)
            assert [d for _, d in rows] == pytest.approx(list(dens), rel=1e-6)
    assert expected_keys == set(by_key)


def _weighted_quantile(vals, weights, p):
    """numpy's linear quantile of ``vals`` repeated ``weights`` times, without repeating them."""
    order = np.argsort(vals)
    v, cum = vals[order], np.cumsum(weights[order])
    pos = p * (cum[-1] - 1)
    k0, k1 = math.floor(pos), math.ceil(pos)
    at = lambda k: v[np.searchsorted(cum, k, side="right")]
    return at(k0) + (pos - k0) * (at(k1) - at(k0))


def test_narrow_kernels_skip_only_zero_terms(spark):
    # Heavy weights make the bandwidth a small fraction of the grid, so most
    # grid points are beyond the kernel's reach of most values.
    rng = random.Random(3)
    rows = [("s", "v", round(rng.gauss(0, 1), 3), rng.randint(1, 10**7)) for _ in range(400)]
    rows += [("s", "v", 8.0, 1), ("s", "w", 1.0, 5), ("s", "w", 2.0, 5)]
    weights = spark.createDataFrame(rows, "source_dataset string, variable string, value double, __w long")
    got = {}
    for r in profile.weighted_value_density(weights, points=60).collect():
        got.setdefault(r["variable"], []).append((r["x"], r["density"]))
    for variable in ("v", "w"):
        vals = np.array([v for _, var, v, _ in rows if var == variable])
        w = np.array([c for _, var, _, c in rows if var == variable], dtype=float)
        lo, hi = _weighted_quantile(vals, w, 0.01), _weighted_quantile(vals, w, 0.99)
        keep = (vals >= lo) & (vals <= hi)
        n = w[keep].sum()
        mean = (w[keep] * vals[keep]).sum() / n
        sd = math.sqrt((w[keep] * (vals[keep] - mean) ** 2).sum() / (n - 1))
        bw = 1.06 * sd * n ** -0.2
        xs = np.linspace(lo, hi, 60)
        dens = (w[keep][None, :] * np.exp(-0.5 * ((xs[:, None] - vals[keep][None, :]) / bw) ** 2)).sum(axis=1)
        dens = dens / (n * bw * math.sqrt(2 * math.pi))
        rows_got = sorted(got[variable])
        assert len(rows_got) == 60
        assert [d for _, d in rows_got] == pytest.approx(list(dens), rel=1e-6, abs=0.0)
        if variable == "v":
            assert 40 * bw < (hi - lo) / 4


def test_density_sums_values_by_cells_however_many_there_are(spark):
    """A hundred times as many values within the same bandwidths make no more cells, and the same density."""
    rows = {n: spark.range(n).select(F.lit("mimic4").alias("source_dataset"), F.lit("x").alias("variable"), F.lit(1).alias("__w"),
                                     ((F.col("id") + 0.5) / n).alias("value"), F.lit(0.0).alias("__lo"), F.lit(0.1).alias("__bw"))
            for n in (1_000, 100_000)}
    cells = {n: profile.density_cells(df, ["source_dataset", "variable"]).agg(F.count("*"), F.sum("__m0")).first() for n, df in rows.items()}
    assert cells[1_000][0] == cells[100_000][0] == 200
    assert cells[100_000][1] == pytest.approx(100 * cells[1_000][1], rel=1e-4)
