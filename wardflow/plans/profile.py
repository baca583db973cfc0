"""Cohort profiles: per-source summaries of stays, readings and drugs.

Every profile runs over all stays and all readings.  Medians are exact
(see :mod:`wardflow.operators.quantiles`); deviations are sample standard
deviations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.config import MICROS_PER_HOUR
from wardflow.operators.joins import bounded_broadcast
from wardflow.operators.quantiles import exact_quantiles
from wardflow.plans import drugs, eicu, harmonize
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

# Stay attributes profiled by category.
CATEGORY_ATTRIBUTES = ("sex", "unit_type", "origin", "discharge_location")
# Summary columns: output prefix -> pooled column.
SUMMARY_COLUMNS = {"age": "raw_age", "height": "raw_height", "weight": "raw_weight", "los": "lengthofstay"}
# Fluids and electrolytes left out of drug prevalence.
PREVALENCE_EXCLUDED = ("Kcl", "NaCL", "dextrose", "gelofusine")
# Variable that never counts towards completeness.
COMPLETENESS_EXCLUDED = ("ventilator_mode",)
DENSITY_POINTS = 200
# Bandwidths beyond which a Gaussian kernel underflows to 0.0 (exp(-800)).
KERNEL_REACH = 40.0
# Values within a cell of this many bandwidths are summed before their kernels are evaluated.
CELL_WIDTH = 0.05
# Terms of exp(z d), where |z d| is at most KERNEL_REACH * CELL_WIDTH / 2: off by less than 2e-8 of the kernel.
CELL_TERMS = 12


def _attribute_rows(pooled: DataFrame, extra: list[str]) -> DataFrame:
    """``source_dataset, attribute, level`` (+ extra columns) for non-NULL levels."""
    rows = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level"))
                     for a in CATEGORY_ATTRIBUTES])
    return pooled.select("source_dataset", *extra, F.explode(rows).alias("a")).select(
        "source_dataset", *extra, "a.attribute", "a.level").where(F.col("level").isNotNull())


def cohort_summary(pooled: DataFrame) -> DataFrame:
    """One row per source: counts, mortality and median and deviation of four measures."""
    base = pooled.groupBy("source_dataset").agg(
        F.countDistinct("patient").alias("n_stays"),
        F.countDistinct("uniquepid").alias("n_persons"),
        F.countDistinct("care_site").alias("n_sites"),
        (F.avg("mortality") * F.lit(100.0)).alias("mortality_pct"),
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"{k}_sd") for k, c in SUMMARY_COLUMNS.items()],
    )
    long = pooled.select("source_dataset", F.explode(F.array(*[
        F.struct(F.lit(k).alias("m"), F.col(c).cast("double").alias("v")) for k, c in SUMMARY_COLUMNS.items()
    ])).alias("x")).select("source_dataset", "x.m", "x.v")
    med = exact_quantiles(long, ["source_dataset", "m"], "v", {"median": 0.5})
    med = med.groupBy(F.col("source_dataset").alias("__s")).agg(
        *[F.max(F.when(F.col("m") == k, F.col("median"))).alias(f"{k}_median") for k in SUMMARY_COLUMNS])
    out = base.join(med, base["source_dataset"] == F.col("__s"), "left")
    cols = ["source_dataset", "n_stays", "n_persons", "n_sites", "mortality_pct"]
    for k in SUMMARY_COLUMNS:
        cols += [f"{k}_median", f"{k}_sd"]
    return out.select(*cols)


def category_shares(pooled: DataFrame) -> DataFrame:
    """Percentage of stays at each level of each attribute, within each source."""
    rows = _attribute_rows(pooled, [])
    counts = rows.groupBy("source_dataset", "attribute", "level").agg(F.count(F.lit(1)).alias("n"))
    totals = rows.groupBy("source_dataset", "attribute").agg(F.count(F.lit(1)).alias("__total"))
    out = counts.join(totals, ["source_dataset", "attribute"])
    return out.select("source_dataset", "attribute", "level", "n",
                      (F.lit(100.0) * F.col("n") / F.col("__total")).alias("pct"))


def los_by_category(pooled: DataFrame) -> DataFrame:
    """Median and deviation of stay length per source and attribute level."""
    rows = _attribute_rows(pooled, ["lengthofstay"])
    keys = ["source_dataset", "attribute", "level"]
    sd = rows.groupBy(*keys).agg(F.stddev_samp("lengthofstay").alias("los_sd"))
    med = exact_quantiles(rows, keys, "lengthofstay", {"los_median": 0.5})
    return sd.join(med, keys, "left").select(*keys, "los_median", "los_sd")


def completeness(harmonized: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Mean and deviation per source of each stay's share of registry variables seen."""
    n_vars = variable_map.select("blended").distinct().where(
        ~F.col("blended").isin(*COMPLETENESS_EXCLUDED)).count()
    per_var = harmonized.groupBy("patient", "variable").agg(F.sum("value").alias("__s"))
    counted = (F.col("__s") > 0) & ~F.col("variable").isin(*COMPLETENESS_EXCLUDED)
    per_stay = per_var.groupBy("patient").agg(F.count_if(counted).alias("__k"))
    pct = F.lit(100.0) * F.col("__k") / F.lit(float(n_vars)) if n_vars else F.lit(None).cast("double")
    per_stay = per_stay.select(harmonize.source_of(F.col("patient")).alias("source_dataset"), pct.alias("pct"))
    return per_stay.groupBy("source_dataset").agg(F.avg("pct").alias("pct_mean"),
                                                  F.stddev_samp("pct").alias("pct_sd"))


def hourly_trends(readings: DataFrame) -> DataFrame:
    """Mean of each variable in each hour since admission, per source.

    Readings are summed by stay first, so counting stays needs no second pass.
    """
    hour = F.floor(F.col("time") / F.lit(MICROS_PER_HOUR)).cast("long")
    by_stay = readings.where("time >= 0").groupBy("source_dataset", "variable", hour.alias("hour"), "patient").agg(
        F.sum("value").alias("total"), F.count("*").alias("n"))
    return by_stay.groupBy("source_dataset", "variable", "hour").agg(
        (F.sum("total") / F.sum("n")).alias("mean_value"), F.count("*").alias("n_stays"), F.sum("n").alias("n_readings"))


def build_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trends of both hospitals."""
    first = harmonize.build_harmonized_measurements(spark, data_dir).withColumn("source_dataset", F.lit(harmonize.SOURCE))
    second = eicu.build_unit_readings(spark, data_dir).withColumn("source_dataset", F.lit(eicu.SOURCE))
    return hourly_trends(first.unionByName(second))


def measurement_frequency(harmonized: DataFrame, pooled: DataFrame, variable_map: DataFrame) -> DataFrame:
    """Distinct reading times per day of stay, per variable and per category.

    A stay without readings of a variable counts 0; means and deviations
    are over all stays of the source with a positive length of stay.  The
    mean and squared distances of the stays that have readings are merged with
    those of the zeros, so the stays-by-variables grid is never built and
    close values lose no digits.
    """
    stays = pooled.where(F.col("lengthofstay").isNotNull() & (F.col("lengthofstay") != 0)).select(
        "patient", "source_dataset", "lengthofstay")
    n_stays = stays.groupBy("source_dataset").agg(F.count(F.lit(1)).alias("__N"))
    times = harmonized.select("patient", "variable", "time").distinct().groupBy("patient", "variable").agg(
        F.count(F.lit(1)).alias("__k"))
    f = times.join(stays, "patient").select("source_dataset", "variable",
                                            (F.col("__k") / F.col("lengthofstay")).alias("f"))
    sums = f.groupBy("source_dataset", "variable").agg(
        F.count("f").cast("double").alias("__seen"), F.avg("f").alias("__m"), F.var_pop("f").alias("__v"))
    registry = variable_map.groupBy(F.col("blended").alias("variable")).agg(F.max("categories").alias("category"))
    # Sources and registry variables are both small: their grid is built on the driver.
    sources = n_stays.collect()
    variables = registry.collect()
    grid = pooled.sparkSession.createDataFrame(
        [(s["source_dataset"], s["__N"], v["variable"], v["category"]) for s in sources for v in variables],
        "source_dataset string, __N long, variable string, category string")
    per_var = grid.join(sums, ["source_dataset", "variable"], "left").fillna(0.0, subset=["__seen", "__m", "__v"])
    n, seen = F.col("__N").cast("double"), F.col("__seen")
    mean = F.col("__m") * seen / n
    var = F.when(n > 1, seen * (F.col("__v") + F.col("__m") * F.col("__m") * (n - seen) / n) / (n - 1))
    per_var = per_var.select("source_dataset", "variable", "category", mean.alias("per_day_mean"),
                             F.sqrt(var).alias("per_day_sd"))
    by_cat = per_var.groupBy("source_dataset", "category").agg(
        F.sum("per_day_mean").alias("per_day_mean"),
        F.sqrt(F.sum(F.col("per_day_sd") * F.col("per_day_sd"))).alias("per_day_sd"))
    return per_var.select("source_dataset", F.lit("variable").alias("level"), F.col("variable").alias("name"),
                          "per_day_mean", "per_day_sd").unionByName(
        by_cat.select("source_dataset", F.lit("category").alias("level"), F.col("category").alias("name"),
                      "per_day_mean", "per_day_sd"))


def drug_prevalence(medications: DataFrame, excluded: tuple = PREVALENCE_EXCLUDED) -> DataFrame:
    """Percentage of stays with any drug row exposed to each ingredient, per source."""
    meds = medications.select(harmonize.source_of(F.col("patient")).alias("source_dataset"), "patient", "variable")
    denom = meds.groupBy("source_dataset").agg(F.countDistinct("patient").alias("__d"))
    num = meds.where(~F.col("variable").isin(*excluded)).groupBy("source_dataset", "variable").agg(
        F.countDistinct("patient").alias("__n"))
    return num.join(denom, "source_dataset").select(
        "source_dataset", "variable", (F.lit(100.0) * F.col("__n") / F.col("__d")).alias("pct"))


def value_density(harmonized: DataFrame, points: int = DENSITY_POINTS,
                  lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Gaussian kernel density per source and variable on a fixed grid.

    Per variable, ``lo`` and ``hi`` are the pooled ``lower`` and ``upper``
    percentiles; values strictly outside them are dropped and the grid is
    ``points`` equally spaced values from ``lo`` to ``hi``.  The bandwidth is
    Scott's rule, ``1.06 sd n^(-1/5)`` over the kept values of that source
    and variable; fewer than two kept values or a zero deviation give no rows.

    Equal values are counted once with a weight (a table written once).  A
    fast Gauss transform then sums values by cells much narrower than a
    bandwidth, and each cell adds the kernels of all its values at once to the
    grid points it reaches (beyond 40 bandwidths a kernel is exactly zero in
    double precision).  So each value costs the same few sums, and the cells
    grow only as bandwidths narrow.  Densities are off by less than 1e-7 of
    their size.
    """
    spark = harmonized.sparkSession
    v = F.col("value").cast("double")
    weights = (
        harmonized.select(harmonize.source_of(F.col("patient")).alias("source_dataset"), "variable", v.alias("value"))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("source_dataset", "variable", "value").agg(F.count(F.lit(1)).alias("__w"))
    )
    return weighted_value_density(materialize(spark, weights, "density_values"), points, lower, upper)


def _cell_centre() -> Column:
    return F.col("__lo") + (F.col("__cell") + F.lit(0.5)) * F.lit(CELL_WIDTH) * F.col("__bw")


def density_cells(values: DataFrame, keys: list[str]) -> DataFrame:
    """Sums ``__m0, __m1, ...`` of ``__w exp(-d^2 / 2) d^k`` per cell, ``d`` being a value's distance to the cell's centre.

    With ``z`` from the centre to a grid point, both in bandwidths, a kernel
    ``exp(-(z - d)^2 / 2)`` is ``exp(-z^2 / 2)`` times the sum over ``k`` of
    ``z^k / k! exp(-d^2 / 2) d^k``.  ``values`` have their bandwidth ``__bw``
    and the grid's start ``__lo``.
    """
    d = F.col("__d")
    moments = [f"__m{k}" for k in range(CELL_TERMS)]
    rows = (values.withColumn("__cell", F.floor((F.col("value") - F.col("__lo")) / (F.lit(CELL_WIDTH) * F.col("__bw"))))
            .withColumn("__d", (F.col("value") - _cell_centre()) / F.col("__bw"))
            .withColumn("__m0", F.col("__w") * F.exp(F.lit(-0.5) * d * d)))
    for before, after in zip(moments, moments[1:]):
        rows = rows.withColumn(after, F.col(before) * d)
    return rows.groupBy(*keys, "__cell").agg(*[F.sum(m).alias(m) for m in moments])


def weighted_value_density(weights: DataFrame, points: int = DENSITY_POINTS,
                           lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """:func:`value_density` over ``source_dataset, variable, value, __w`` rows,
    each standing for ``__w`` equal readings."""
    bounds = exact_quantiles(weights, ["variable"], "value", {"__lo": lower, "__hi": upper}, weight_col="__w")
    kept = weights.join(bounded_broadcast(bounds), "variable").where(
        (F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi")))
    keys = ["source_dataset", "variable"]
    spark = weights.sparkSession
    means = materialize(spark, kept.groupBy(*keys).agg(
        F.sum("__w").alias("__n"), (F.sum(F.col("__w") * F.col("value")) / F.sum("__w")).alias("__mean")),
        "density_means")
    # Sample deviation from squared distances to the mean (two passes, no cancellation).
    spread = kept.join(bounded_broadcast(means), keys).groupBy(*keys).agg(
        F.sum(F.col("__w") * (F.col("value") - F.col("__mean")) ** 2).alias("__ss"),
        F.first("__n").alias("__n"))
    sd = F.sqrt(F.col("__ss") / (F.col("__n") - F.lit(1)).cast("double"))
    stats = spread.where(F.col("__n") >= 2).withColumn("__sd", sd).where(F.col("__sd") > 0)
    stats = stats.join(bounded_broadcast(bounds), "variable").withColumn(
        "__bw", F.lit(1.06) * F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
    step = (F.col("__hi") - F.col("__lo")) / F.lit(float(points - 1))
    params = materialize(spark, stats.select(*keys, "__n", "__bw", "__lo", step.alias("__step")), "density_params")
    centre = _cell_centre()
    cells = density_cells(kept.select(*keys, "value", "__w").join(bounded_broadcast(params), keys), keys)
    # A cell only reaches grid points within KERNEL_REACH bandwidths: beyond that its
    # kernels are 0.0 in double precision, so skipping those points changes nothing.
    reach = F.lit(KERNEL_REACH) * F.col("__bw")
    first = F.greatest(F.lit(0), F.ceil((centre - reach - F.col("__lo")) / F.col("__step")).cast("int"))
    last = F.least(F.lit(points - 1), F.floor((centre + reach - F.col("__lo")) / F.col("__step")).cast("int"))
    near = (cells.join(bounded_broadcast(params), keys).withColumns({"__first": first, "__last": last, "__centre": centre})
            .where(F.col("__first") <= F.col("__last")))
    x = F.col("__lo") + F.col("__i").cast("double") * F.col("__step")
    z = F.col("__z")
    series = F.col(f"__m{CELL_TERMS - 1}")
    for k in range(CELL_TERMS - 1, 0, -1):
        series = F.col(f"__m{k - 1}") + series * z / F.lit(float(k))
    contrib = (near.select("*", F.explode(F.sequence("__first", "__last")).alias("__i"))
               .withColumn("__z", (x - F.col("__centre")) / F.col("__bw"))
               .select(*keys, "__i", (F.exp(F.lit(-0.5) * z * z) * series).alias("__c")))
    # Every grid point gets a row, also where no value reaches it.
    grid = params.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("__i"),
                         F.lit(0.0).alias("__c"))
    sums = contrib.unionByName(grid).groupBy(*keys, "__i").agg(F.sum("__c").alias("__sum"))
    dens = sums.join(bounded_broadcast(params), keys)
    norm = F.col("__n").cast("double") * F.col("__bw") * F.lit(math.sqrt(2 * math.pi))
    return dens.select(*keys, x.alias("x"), (F.col("__sum") / norm).alias("density"))


def format_summary(summary: DataFrame, rounding: int = 1) -> DataFrame:
    """``median (sd)`` text per measure, rounded half-even."""
    def text(k):
        fmt = f"%.{rounding}f"
        med = F.format_string(fmt, F.bround(F.col(f"{k}_median"), rounding))
        sd = F.coalesce(F.format_string(fmt, F.bround(F.col(f"{k}_sd"), rounding)), F.lit("nan"))
        return F.when(F.col(f"{k}_median").isNotNull(), F.concat(med, F.lit(" ("), sd, F.lit(")"))).alias(k)
    return summary.select("source_dataset", *[text(k) for k in SUMMARY_COLUMNS])


# ---------------------------------------------------------------- jobs


def build_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source summary of the pooled stays."""
    return cohort_summary(harmonize.build_recorded_stays(spark, data_dir))


def build_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source percentages of each category level."""
    return category_shares(harmonize.build_stay_categories(spark, data_dir))


def build_los_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and deviation of length of stay by source and category level."""
    return los_by_category(materialize(spark, harmonize.build_stay_categories(spark, data_dir), "stay_categories"))


def build_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source mean share of registry variables each stay has."""
    return completeness(harmonize.build_harmonized_measurements(spark, data_dir),
                        read_table(spark, data_dir, "variable_map"))


def build_measurement_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading frequency per day of stay, per variable and per category."""
    return measurement_frequency(harmonize.build_harmonized_measurements(spark, data_dir),
                                 harmonize.build_stay_outcomes(spark, data_dir),
                                 read_table(spark, data_dir, "variable_map"))


def build_drug_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source share of stays with drugs exposed to each ingredient."""
    return drug_prevalence(drugs.build_harmonized_medications(spark, data_dir))


def build_value_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of every variable's values per source."""
    return value_density(harmonize.build_harmonized_measurements(spark, data_dir))


def build_format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort summary as centre (spread) text."""
    return format_summary(build_cohort_summary(spark, data_dir))


# ------------------------------------- the same queries in DuckDB SQL, for tests

_P = harmonize.POOLED_STAYS_SQL
_H = harmonize.HARMONIZED_MEASUREMENTS_SQL

COHORT_SUMMARY_SQL = f"""
SELECT source_dataset, count(DISTINCT patient) AS n_stays, count(DISTINCT uniquepid) AS n_persons,
       count(DISTINCT care_site) AS n_sites, 100.0 * avg(mortality) AS mortality_pct,
       median(raw_age) AS age_median, stddev_samp(raw_age) AS age_sd,
       median(raw_height) AS height_median, stddev_samp(raw_height) AS height_sd,
       median(raw_weight) AS weight_median, stddev_samp(raw_weight) AS weight_sd,
       median(lengthofstay) AS los_median, stddev_samp(lengthofstay) AS los_sd
FROM ({_P}) GROUP BY 1
"""

_ATTR = f"""
WITH p AS ({_P}),
a AS (SELECT source_dataset, 'sex' AS attribute, sex::VARCHAR AS level, lengthofstay FROM p
      UNION ALL SELECT source_dataset, 'unit_type', unit_type, lengthofstay FROM p
      UNION ALL SELECT source_dataset, 'origin', origin, lengthofstay FROM p
      UNION ALL SELECT source_dataset, 'discharge_location', discharge_location, lengthofstay FROM p)
"""

CATEGORY_SHARES_SQL = _ATTR + """
SELECT source_dataset, attribute, level, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY source_dataset, attribute) AS pct
FROM a WHERE level IS NOT NULL GROUP BY 1, 2, 3
"""

LOS_BY_CATEGORY_SQL = _ATTR + """
SELECT source_dataset, attribute, level, median(lengthofstay) AS los_median, stddev_samp(lengthofstay) AS los_sd
FROM a WHERE level IS NOT NULL GROUP BY 1, 2, 3
"""

COMPLETENESS_SQL = f"""
WITH h AS ({_H}),
n AS (SELECT count(DISTINCT blended) AS k FROM variable_map WHERE blended <> 'ventilator_mode'),
s AS (SELECT patient, variable, sum(value) AS t FROM h GROUP BY 1, 2),
p AS (SELECT patient, 100.0 * count(*) FILTER (WHERE t > 0 AND variable <> 'ventilator_mode') / (SELECT k FROM n) AS pct
      FROM s GROUP BY 1)
SELECT split_part(patient, '-', 1) AS source_dataset, avg(pct) AS pct_mean, stddev_samp(pct) AS pct_sd
FROM p GROUP BY 1
"""

MEASUREMENT_FREQUENCY_SQL = f"""
WITH h AS ({_H}), p AS (SELECT * FROM ({_P}) WHERE lengthofstay IS NOT NULL AND lengthofstay <> 0),
reg AS (SELECT blended AS variable, max(categories) AS category FROM variable_map GROUP BY 1),
k AS (SELECT patient, variable, count(DISTINCT time) AS k FROM h GROUP BY 1, 2),
grid AS (SELECT p.patient, p.source_dataset, p.lengthofstay, reg.variable, reg.category FROM p, reg),
f AS (SELECT g.source_dataset, g.variable, g.category, coalesce(k.k, 0) / g.lengthofstay AS f
      FROM grid g LEFT JOIN k ON k.patient = g.patient AND k.variable = g.variable),
v AS (SELECT source_dataset, variable, category, avg(f) AS m, stddev_samp(f) AS s FROM f GROUP BY 1, 2, 3)
SELECT source_dataset, 'variable' AS level, variable AS name, m AS per_day_mean, s AS per_day_sd FROM v
UNION ALL
SELECT source_dataset, 'category', category, sum(m), sqrt(sum(s * s)) FROM v GROUP BY 1, 3
"""

DRUG_PREVALENCE_SQL = f"""
WITH m AS ({drugs.HARMONIZED_MEDICATIONS_SQL}),
d AS (SELECT split_part(patient, '-', 1) AS src, count(DISTINCT patient) AS d FROM m GROUP BY 1)
SELECT split_part(m.patient, '-', 1) AS source_dataset, m.variable,
       100.0 * count(DISTINCT m.patient) / max(d.d) AS pct
FROM m JOIN d ON d.src = split_part(m.patient, '-', 1)
WHERE m.variable NOT IN ('Kcl', 'NaCL', 'dextrose', 'gelofusine')
GROUP BY 1, 2
"""

FORMAT_SUMMARY_SQL = f"""
WITH s AS ({COHORT_SUMMARY_SQL})
SELECT source_dataset,
  CASE WHEN age_median IS NOT NULL THEN printf('%.1f', round_even(age_median, 1)) || ' (' || coalesce(printf('%.1f', round_even(age_sd, 1)), 'nan') || ')' END AS age,
  CASE WHEN height_median IS NOT NULL THEN printf('%.1f', round_even(height_median, 1)) || ' (' || coalesce(printf('%.1f', round_even(height_sd, 1)), 'nan') || ')' END AS height,
  CASE WHEN weight_median IS NOT NULL THEN printf('%.1f', round_even(weight_median, 1)) || ' (' || coalesce(printf('%.1f', round_even(weight_sd, 1)), 'nan') || ')' END AS weight,
  CASE WHEN los_median IS NOT NULL THEN printf('%.1f', round_even(los_median, 1)) || ' (' || coalesce(printf('%.1f', round_even(los_sd, 1)), 'nan') || ')' END AS los
FROM s
"""
