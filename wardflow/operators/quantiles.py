"""Exact, distributed order statistics and the steps built on them.

Exact percentiles need each value's rank inside its group.  A plain window
or ``percentile`` aggregate would gather a whole group (one variable may
hold a third of all readings) into one task.  Instead:

1. identical values are counted first (map-side combine), so repeats cost
   nothing;
2. each group's distinct values are cut into buckets of about equal size
   at approximate quantiles (read back once, so every recomputation agrees),
   which spreads a large group over many tasks;
3. running counts are computed inside each bucket, and each bucket's
   offset comes from a small table of per-bucket totals;
4. the values at the two ranks around ``p * (n - 1)`` are joined from a small
   table of targets and interpolated linearly.

Only tables with one row per (group, bucket) or per (group, probability)
are small; nothing grows with the number of readings on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wardflow.functions.codes import clamp
from wardflow.operators.joins import bounded_broadcast
from wardflow.sources.sinks import materialize

_ALL = "__all_rows"


# Distinct values one task ranks at most (about); larger groups are cut into buckets.
ROWS_PER_BUCKET = 1_000_000
# Relative rank accuracy of the approximate cut points (1 / this).
CUT_ACCURACY = 10_000


def _bucket_column(df: DataFrame, group_cols: list[str], order_col: str, n_buckets: int,
                   cuts: list | None = None):
    """A deterministic bucket number that grows with ``order_col`` inside each group.

    Cut points are approximate quantiles of ``order_col`` per group, given
    as a list of ``(group values, cuts)``, as a written table with the group
    columns and ``__cuts`` (groups absent from it form one bucket), or
    computed here and read back.  Fixed cut points make every recomputation
    of the plan assign rows to the same buckets.  Returns ``(frame, bucket
    column)``.
    """
    spark = df.sparkSession
    key = F.col(order_col).cast("double")
    bucket = lambda arr: F.coalesce(F.size(F.filter(arr, lambda c: c < key)), F.lit(0))
    if isinstance(cuts, DataFrame):
        table = cuts.select(*[F.col(c).alias(f"__c_{c}") for c in group_cols], "__cuts")
        cond = F.lit(True)
        for c in group_cols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"__c_{c}"))
        joined = df.join(bounded_broadcast(table), cond, "left").drop(*[f"__c_{c}" for c in group_cols])
        return joined, bucket(F.col("__cuts"))
    if cuts is None:
        if n_buckets <= 1:
            return df, F.lit(0)
        stats = df.groupBy(*group_cols).agg(F.percentile_approx(key, bucket_probs(n_buckets), 10_000).alias("__cuts"))
        return _bucket_column(df, group_cols, order_col, n_buckets, materialize(spark, stats, "bucket_cuts"))
    cuts = [(g, sorted(set(x for x in (c or []) if x is not None))) for g, c in cuts]
    if not group_cols:
        arr = F.array(*[F.lit(float(x)) for x in (cuts[0][1] if cuts else [])]).cast("array<double>")
        return df, bucket(arr)
    fields = [df.schema[c] for c in group_cols]
    schema = StructType([StructField(f"__c_{f.name}", f.dataType, True) for f in fields]
                        + [StructField("__cuts", ArrayType(DoubleType()), True)])
    table = spark.createDataFrame([(*g, c) for g, c in cuts], schema)
    cond = F.lit(True)
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__c_{c}"))
    joined = df.join(bounded_broadcast(table), cond, "left").drop(*[f"__c_{c}" for c in group_cols])
    return joined, bucket(F.col("__cuts"))


def bucket_probs(n_buckets: int) -> list[float]:
    """Probabilities of the cut points between ``n_buckets`` buckets."""
    return [i / n_buckets for i in range(1, n_buckets)]


def default_buckets(spark) -> int:
    """Buckets per group: about one per shuffle partition."""
    return min(256, int(spark.conf.get("spark.sql.shuffle.partitions")))


def running_count(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  weight_col: str | None = None, n_buckets: int | None = None,
                  cuts: list | DataFrame | None = None) -> DataFrame:
    """Add ``cum_end``: the running sum of ``weight_col`` (or 1) within each group.

    Rows are ordered by ``order_cols`` (the first one numeric), which should
    be unique within a group; ``cum_end`` includes the row itself.  Each
    group is cut into value buckets of about equal size, running sums are
    taken inside buckets, and each bucket's offset comes from a small table
    of bucket totals, so one large group is spread over many tasks.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    n_buckets = n_buckets or default_buckets(spark)
    w = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    base, bucket = _bucket_column(df.withColumn("__w", w), group_cols, order_cols[0], n_buckets, cuts)
    base = base.withColumn("__b", bucket)
    if "__cuts" in base.columns:
        base = base.drop("__cuts")
    local_w = (
        Window.partitionBy(*group_cols, "__b")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.withColumn("__local", F.sum("__w").over(local_w))
    if cuts is None and n_buckets <= 1:
        # One bucket per group: the running sum is the rank, no offsets needed.
        return local.withColumn("cum_end", F.col("__local").cast("long")).drop("__b", "__local", "__w")
    totals = base.groupBy(*group_cols, "__b").agg(F.sum("__w").alias("__tot"))
    before = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__tot").over(before), F.lit(0)))
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in [*group_cols, "__b"]], "__off")
    cond = F.col("__b") == F.col("__o___b")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    joined = local.join(bounded_broadcast(offsets), cond, "inner")
    out = joined.withColumn("cum_end", (F.col("__off") + F.col("__local")).cast("long"))
    return out.drop("__b", "__local", "__off", "__w", *[f"__o_{c}" for c in [*group_cols, "__b"]])


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                    probs: dict[str, float], weight_col: str | None = None,
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    Returns one row per group with at least one non-NULL, non-NaN value and
    one double column per name in ``probs`` (name -> probability in [0, 1]).
    The result equals numpy's default ``linear`` method.  With ``weight_col``
    each row stands for that many (a positive whole number of) equal values.

    The table of distinct values per group and their counts is written once
    to the shared folder, so the plan above it runs once.  A group with more
    than ``rows_per_bucket`` distinct values is cut into buckets of about
    that many at approximate quantiles, so no task ranks more than about
    ``rows_per_bucket`` values however large the group; smaller groups are
    ranked whole.  The result (one row per group) is written too, so it is
    computed when this returns.
    """
    group_cols = list(group_cols)
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    src = df
    if not group_cols:
        src = src.withColumn(_ALL, F.lit(1))
        gcols = [_ALL]
    else:
        gcols = group_cols
    v = F.col(value_col).cast("double")
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    counted = (
        src.select(*gcols, v.alias("__v"), w.alias("__w"))
        .where(F.col("__v").isNotNull() & ~F.isnan("__v") & (F.col("__w") > 0))
        .groupBy(*gcols, "__v")
        .agg(F.sum("__w").alias("__n"))
    )
    spark = df.sparkSession
    vals = materialize(spark, counted, "quantile_values")
    sizes = materialize(spark, vals.groupBy(*gcols).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("__n").alias("__size")), "quantile_sizes")
    most = sizes.agg(F.max("__distinct")).first()[0] or 0
    n_buckets = math.ceil(most / rows_per_bucket)
    if n_buckets > 1:
        # Only groups with more distinct values than one task should rank get cut points.
        big = sizes.where(F.col("__distinct") > rows_per_bucket).select(*[F.col(c).alias(f"__g_{c}") for c in gcols])
        cond = F.lit(True)
        for c in gcols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"__g_{c}"))
        cuts = (vals.join(bounded_broadcast(big), cond, "left_semi").groupBy(*gcols)
                .agg(F.percentile_approx("__v", bucket_probs(n_buckets), CUT_ACCURACY).alias("__cuts")))
        ranked = running_count(vals, gcols, ["__v"], "__n", cuts=materialize(spark, cuts, "quantile_cuts"))
    else:
        ranked = running_count(vals, gcols, ["__v"], "__n", n_buckets=1)
    return _pick_ranks(ranked, bounded_broadcast(_targets_frame(sizes, gcols, probs)), gcols, probs, group_cols)


def _targets_frame(sizes: DataFrame, gcols: list[str], probs: dict[str, float]) -> DataFrame:
    """The two ranks around ``p * (size - 1)`` of each group and probability."""
    prob_rows = F.array(*[F.struct(F.lit(k).alias("name"), F.lit(float(p)).alias("p"))
                          for k, p in probs.items()])
    return (
        sizes.select(*gcols, "__size", F.explode(prob_rows).alias("__t"))
        .withColumn("__pos", F.col("__t.p") * (F.col("__size") - 1).cast("double"))
        .withColumn("__k0", F.floor("__pos").cast("long"))
        .withColumn("__k1", F.least(F.ceil("__pos").cast("long"), F.col("__size") - 1))
        .withColumn("__frac", F.col("__pos") - F.col("__k0").cast("double"))
        .select(*gcols, F.col("__t.name").alias("__name"), "__frac",
                F.explode(F.array(
                    F.struct(F.lit(0).alias("which"), F.col("__k0").alias("k")),
                    F.struct(F.lit(1).alias("which"), F.col("__k1").alias("k")),
                )).alias("__r"))
        .select(*[F.col(c).alias(f"__t_{c}") for c in gcols], "__name", "__frac",
                F.col("__r.which").alias("__which"), F.col("__r.k").alias("__k"))
    )


def _pick_ranks(ranked: DataFrame, targets: DataFrame, gcols: list[str], probs: dict[str, float],
                group_cols: list[str]) -> DataFrame:
    """Values at the target ranks, interpolated per group and probability."""
    ranked = ranked.withColumn("__start", F.col("cum_end") - F.col("__n"))
    cond = (F.col("__k") >= F.col("__start")) & (F.col("__k") < F.col("cum_end"))
    for c in gcols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__t_{c}"))
    hits = ranked.join(targets, cond, "inner")
    per_prob = hits.groupBy(*gcols, "__name").agg(
        F.max(F.when(F.col("__which") == 0, F.col("__v"))).alias("__v0"),
        F.max(F.when(F.col("__which") == 1, F.col("__v"))).alias("__v1"),
        F.max("__frac").alias("__frac"),
    ).withColumn("__q", F.col("__v0") + F.col("__frac") * (F.col("__v1") - F.col("__v0")))
    out = per_prob.groupBy(*gcols).agg(
        *[F.max(F.when(F.col("__name") == k, F.col("__q"))).alias(k) for k in probs]
    )
    if not group_cols:
        out = out.drop(_ALL)
    # One row per group: written once, so every later use (size checks, joins) reads it.
    return materialize(ranked.sparkSession, out, "quantiles")


def fit_quantiles(df: DataFrame, group_col: str = "variable", value_col: str = "value") -> DataFrame:
    """5th, 50th and 95th percentiles per group as ``lo, m, hi``.

    A degenerate range (``lo == hi``) is widened to ``0.5 m`` and ``2 m``.
    """
    q = exact_quantiles(df, [group_col] if group_col else [], value_col,
                        {"lo": 0.05, "m": 0.5, "hi": 0.95})
    same = F.col("lo") == F.col("hi")
    return q.select(
        *([group_col] if group_col else []),
        F.when(same, F.col("m") * 0.5).otherwise(F.col("lo")).alias("lo"),
        F.col("m"),
        F.when(same, F.col("m") * 2.0).otherwise(F.col("hi")).alias("hi"),
    )


def robust_scale_column(value: Column, lo: Column, m: Column, hi: Column,
                        clip: bool = True, normalize: bool = False) -> Column:
    """Scale one value with fitted ``lo, m, hi``.

    Clip only: clamp to ``[m - 4 (m - lo), m + 4 (hi - m)]``.  Normalize only:
    ``2 (v - lo) / (hi - lo) - 1``.  Both: normalize, then clamp to [-4, 4].
    A zero range gives NULL; NULL stays NULL.
    """
    rng = hi - lo
    out = value
    if normalize:
        out = F.lit(2.0) * F.try_divide(out - lo, rng) - F.lit(1.0)
        if clip:
            out = clamp(out, F.lit(-4.0), F.lit(4.0))
    elif clip:
        out = clamp(out, m - F.lit(4.0) * (m - lo), m + F.lit(4.0) * (hi - m))
    return F.when(rng != F.lit(0.0), out)


def robust_scale(df: DataFrame, stats: DataFrame, key: str = "variable", value_col: str = "value",
                 clip: bool = True, normalize: bool = False) -> DataFrame:
    """Replace ``value_col`` by its robustly scaled value, from per-key ``stats``."""
    s = stats.select(F.col(key).alias("__k"), F.col("lo").alias("__lo"),
                     F.col("m").alias("__m"), F.col("hi").alias("__hi"))
    joined = df.join(bounded_broadcast(s), df[key] == F.col("__k"), "left")
    scaled = robust_scale_column(F.col(value_col), F.col("__lo"), F.col("__m"), F.col("__hi"),
                                 clip=clip, normalize=normalize)
    return joined.withColumn(value_col, scaled).drop("__k", "__lo", "__m", "__hi")


def trim_percentiles(df: DataFrame, key: str = "variable", value_col: str = "value",
                     lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Blank values strictly outside the per-key ``[lower, upper]`` percentiles."""
    q = exact_quantiles(df, [key], value_col, {"__lo": lower, "__hi": upper})
    q = q.withColumnRenamed(key, "__k")
    joined = df.join(bounded_broadcast(q), df[key] == F.col("__k"), "left")
    v = F.col(value_col)
    kept = F.when(~((v < F.col("__lo")) | (v > F.col("__hi"))), v)
    return joined.withColumn(value_col, kept).drop("__k", "__lo", "__hi")


def median_impute(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` with the median of their group (or of all rows)."""
    by = list(by or [])
    out = df
    for c in cols:
        med = exact_quantiles(df, by, c, {"__med": 0.5})
        if by:
            med = med.select(*[F.col(b).alias(f"__b_{b}") for b in by], "__med")
            cond = F.lit(True)
            for b in by:
                cond = cond & out[b].eqNullSafe(F.col(f"__b_{b}"))
            out = out.join(bounded_broadcast(med), cond, "left").drop(*[f"__b_{b}" for b in by])
            out = out.withColumn(c, F.coalesce(F.col(c), F.col("__med"))).drop("__med")
        else:
            row = med.first()
            fill = row["__med"] if row is not None else None
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(fill).cast("double")))
    return out
