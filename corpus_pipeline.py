"""From raw documents to a training mix, in five stages.

Each stage reads what the one before it kept.  Its result is written as
Parquet under the shared folder and read again, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.contamination import mark_contaminated
from wardflow.llm.exact import mark_copies
from wardflow.llm.mixing import mix
from wardflow.llm.quality import apply_quality, fit_quality
from wardflow.llm.simhash import near_duplicates
from wardflow.llm.text import broadcast_if_small, without
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table


def new_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and that column's name.

    Ids may be missing or repeat, so stages decide by row.  The table is
    written, so that numbers don't change; as every stage writes one, its
    texts are compressed more than usual.
    """
    row = new_name(docs, "row_number")
    return materialize(spark, docs.withColumn(row, F.monotonically_increasing_id()), "numbered", compression="zstd"), row


def by_row(rows: DataFrame, row: str) -> DataFrame:
    """The documents known by their row numbers instead of their ids."""
    return rows.withColumn("doc_id", F.col(row))


def drop_rows(spark: SparkSession, rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The documents without the rows numbered in ``dropped(doc_id)``, with the columns they came with."""
    gone = materialize(spark, dropped.select(F.col("doc_id").alias(row)), "dropped_rows")
    return without(rows, gone, row).drop(row)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, each row by its own text; null texts count as empty."""
    rows, row = numbered(spark, docs)
    scores = apply_quality(by_row(rows, row), fit_quality(spark, rows, read_table(spark, sf_dir, "labels")))
    return drop_rows(spark, rows, row, scores.where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the longest, of those that are equal but for white space.

    Of rows as long, the smallest id stays, missing ones last.  Null and empty texts are one document.
    """
    rows, row = numbered(spark, docs)
    copies = mark_copies(spark, rows.select("doc_id", "text", row), prefer=F.coalesce(F.length("text"), F.lit(0)), row=row)
    return drop_rows(spark, rows, row, copies.where("not kept").select(F.col(row).alias("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, missing ones last."""
    rows, row = numbered(spark, docs)
    groups = near_duplicates(spark, by_row(rows, row), n_words=4, max_bits=4).select("doc_id", "component_id")
    ids = rows.select(F.col(row).alias("doc_id"), F.struct(F.isnull("doc_id"), F.col("doc_id"), F.col(row).alias("row")).alias("rank"))
    groups = materialize(spark, groups.join(ids, "doc_id"), "near_copies")
    first = groups.groupBy("component_id").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = materialize(spark, first.select("component_id", F.col("first.row").alias("stays")), "first_rows")
    return drop_rows(spark, rows, row, groups.join(broadcast_if_small(first), "component_id").where("doc_id <> stays"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop each row that holds a benchmark passage."""
    rows, row = numbered(spark, docs)
    return drop_rows(spark, rows, row, mark_contaminated(spark, by_row(rows, row), read_table(spark, sf_dir, "benchmark")).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out rows so that sources get their shares; ``copy`` numbers the repeats.

    A missing source is one of its own.  If the documents have a column
    ``copy``, the new one gets an underscore before its name.
    """
    rows, row = numbered(spark, docs)
    planned = mix(spark, rows.select("doc_id", "text", "source", row), row=row).where("copies > 0")
    times = F.sequence(F.lit(1), F.col("copies").cast("int")).alias("times")
    planned = materialize(spark, planned.select(F.struct(F.col(row).alias("row"), times).alias("plan")), "copies")
    joined = rows.select(F.struct(*docs.columns).alias("doc"), F.col(row).alias("of")).join(
        broadcast_if_small(planned, 32), F.col("of") == F.col("plan.row"))
    return joined.select("doc.*", F.explode("plan.times").alias(new_name(docs, "copy")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
