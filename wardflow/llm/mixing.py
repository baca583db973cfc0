"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.text import broadcast_if_small
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

TOLERANCE = 1e-6
MAX_STEPS = 60
SLICES = 256


def source_key(source: str = "source") -> Column:
    """A key that is never null and sorts as the sources do by code point, null last."""
    return F.coalesce(F.concat(F.lit("a"), F.col(source).cast("string")), F.lit("b"))


def water_fill(totals: DataFrame, cap: float) -> DataFrame:
    """Share all words among ``totals(key, source_size, weight)``, at most ``cap`` times each source's size.

    Sources that would exceed their limit keep it, and the excess goes to the
    others by weight.  A source is limited exactly if, with all sources of a
    lower limit per weight limited, its share of the rest is above its limit.
    """
    limit = F.col("source_size") * F.lit(cap)
    below = Window.orderBy(limit / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("rest") / F.col("rest_weight")
    ranked = totals.withColumns({
        "rest": F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(below), F.lit(0.0)),
        "rest_weight": F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(below), F.lit(0))})
    full = level * F.col("weight") >= limit
    shared = ranked.withColumn("full", full).withColumn(
        "level", F.max(F.when(~F.col("full"), level)).over(Window.partitionBy()))
    return shared.select("key", "source_size", "full", F.when(F.col("full"), limit)
                         .otherwise(F.col("level") * F.col("weight")).alias("target"))


def tilted_rate(size: Column, cap: float) -> Column:
    """Expected copies of a document: exponential in its share of words, at most ``cap``."""
    return F.when(F.col("full"), F.lit(float(cap))).otherwise(
        F.least(F.lit(float(cap)), F.exp(F.least(F.lit(50.0), F.col("tilt") * size / F.col("scale")))))


def balance(spark: SparkSession, sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Solve the dual of entropy balancing: one tilt per source, by Newton steps.

    Of all rates that give a source its target in words, the solution is the
    closest to one copy of each document in relative entropy.  Each step sums
    the rates and their slopes over ``sizes(key, size, n)``, the exact counts
    of documents by source and size, for all sources at once.  Steps that
    leave the known bracket of a tilt are replaced by its middle.
    """
    scale = sizes.groupBy("key").agg((F.sum(F.col("n") * F.col("size") * F.col("size"))
                                      / F.greatest(F.sum(F.col("n") * F.col("size")), F.lit(1))).alias("scale"))
    state = materialize(spark, targets.join(scale, "key").select(
        "*", F.lit(0.0).alias("tilt"), F.lit(-700.0).alias("low"), F.lit(700.0).alias("high"),
        F.lit(1.0).alias("error")), "tilts")
    words, rate = F.col("n") * F.col("size"), tilted_rate(F.col("size"), cap)
    for _ in range(MAX_STEPS):
        sums = sizes.join(broadcast_if_small(state, 128), "key").groupBy("key").agg(
            F.sum(words * rate).alias("got"),
            F.sum(F.when(rate < cap, words * rate * F.col("size") / F.col("scale")).otherwise(0.0)).alias("slope"))
        gap = F.log(F.try_divide("target", "got"))
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.try_divide(gap * F.col("got"), F.col("slope"))
        middle = (F.col("low") + F.col("high")) / 2
        done = F.col("full") | (F.col("target") <= 0) | (F.abs(gap) < TOLERANCE)
        state = materialize(spark, state.drop("error").join(sums, "key").select(
            "key", "source_size", "full", "target", "scale", "tilt", low.alias("low"), high.alias("high"),
            F.when(done, 0.0).otherwise(F.abs(gap)).alias("error"), newton.alias("newton"))
            .withColumn("tilt", F.when((F.col("error") == 0) | F.isnull("error"), F.col("tilt"))
                        .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                        .otherwise(middle)).drop("newton"), "tilts")
        if not state.where("error > 0").limit(1).count():
            break
    return state


def whole_copies(spark: SparkSession, docs: DataFrame, state: DataFrame, cap: float, own: list[str]) -> DataFrame:
    """Round the rates of ``docs(doc_id, key, size)`` to ``copies``, keeping each source near its target.

    Documents of a source fall into bands of about equal size.  From the
    largest band to the smallest, each band takes the whole number of copies
    that brings the running total closest to the running target, so that
    small documents make up for what large ones miss.  Within a band the
    copies are dealt evenly, the remainder by a hash of the id.  The columns
    ``own`` are passed on.
    """
    band = F.when(F.col("size") > 0, F.floor(F.log2("size") * 8)).otherwise(-1).cast("int")
    mark = F.xxhash64("doc_id", "size")
    rated = docs.join(broadcast_if_small(state, 128), "key").select(
        "doc_id", *own, "key", "size", "source_size", "target", tilted_rate(F.col("size"), cap).alias("rate"),
        band.alias("band"), mark.alias("mark"), F.pmod(mark, F.lit(SLICES)).alias("slice"))
    slices = materialize(spark, rated.groupBy("key", "band", "slice").agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), F.sum(F.col("rate") * F.col("size")).alias("due")),
        "band_slices")
    bands = slices.groupBy("key", "band").agg(F.sum("n").alias("n"), F.sum("words").alias("words"), F.sum("due").alias("due"))
    rows = bands.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("band", "n", "words", "due")), asc=False).alias("b"))

    def take(done: Column, b: Column) -> Column:
        size = b["words"] / b["n"]
        copies = F.when(b["words"] > 0, F.least(F.greatest(F.round(F.try_divide(done["owed"] + b["due"], size)), F.lit(0.0)),
                                                b["n"] * F.lit(float(cap)))).otherwise(b["n"].cast("double"))
        taken = F.struct(b["band"].alias("band"), b["n"].alias("band_docs"), copies.cast("long").alias("copies"))
        return F.struct((done["owed"] + b["due"] - copies * F.coalesce(size, F.lit(0.0))).alias("owed"),
                        F.concat(done["taken"], F.array(taken)).alias("taken"))

    start = F.struct(F.lit(0.0).alias("owed"),
                     F.array().cast("array<struct<band:int,band_docs:bigint,copies:bigint>>").alias("taken"))
    planned = rows.select("key", F.inline(F.aggregate("b", start, take)["taken"]))
    before = Window.partitionBy("key", "band").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = materialize(spark, slices.select("key", "band", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"))
                       .join(planned, ["key", "band"]), "copies_by_slice")
    place = F.col("skip") + F.row_number().over(Window.partitionBy("key", "band", "slice").orderBy("mark", "doc_id"))
    extra = F.when(place <= F.col("copies") % F.col("band_docs"), 1).otherwise(0)
    return rated.join(broadcast_if_small(plan, 96), ["key", "band", "slice"]).select(
        "doc_id", *own, "key", "size", "source_size", "target", "rate",
        (F.floor(F.col("copies") / F.col("band_docs")) + extra).cast("long").alias("copies"))


def mix(spark: SparkSession, docs: DataFrame, cap: int = 3, row: str | None = None) -> DataFrame:
    """Choose how often each document enters a mix as large as the corpus.

    Sources, ordered by code point with null last, weigh 1, 2, 3, 1, 2, 3 and
    so on.  A source gets at most ``cap`` times its words.  Sizes are numbers
    of words; null and empty texts have none and change nothing.  The result
    depends only on ids, sizes and sources, so reruns agree.  Rows that repeat
    are separate documents; ``row`` may name a column that tells them apart.
    Other columns are ignored.

    Returns ``doc_id, size, source_size, target, taken, copies, rate``, and ``row`` if given.
    """
    own = [row] if row else []
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(spark, docs.select("doc_id", *own, source_key().alias("key"), size.alias("size")), "sizes")
    counts = materialize(spark, sized.groupBy("key", "size").agg(F.count("*").alias("n")), "size_counts")
    totals = counts.groupBy("key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    weighted = totals.withColumn("weight", (F.row_number().over(Window.orderBy("key")) - 1) % 3 + 1)
    state = balance(spark, counts, water_fill(weighted, float(cap)), float(cap))
    return whole_copies(spark, sized, state, float(cap), own).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate", *own)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents; no document is taken more than three times."""
    return mix(spark, read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
