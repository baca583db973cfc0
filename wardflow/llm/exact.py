"""Exact duplicates: group by a 128-bit content hash, then compare the texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import broadcast_if_small
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table


def squeezed(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def content_digest(content: Column) -> Column:
    """128 bits of the content, as binary."""
    return F.unhex(F.md5(content))


def mark_copies(spark: SparkSession, docs: DataFrame, prefer: Column | None = None,
                digest: Callable[[Column], Column] = content_digest, row: str | None = None) -> DataFrame:
    """Find for every document the one that stands for all documents of equal content.

    Texts are equal when they match after white space is deleted.  The row
    with the largest ``prefer`` value stays, then the smallest ``doc_id``, null last.
    Only hashes travel for documents without copies.  The texts of the others
    are compared byte by byte; texts that share a hash but differ form groups
    of their own.  Partial counts are taken before each shuffle, so a group
    that holds a large share of all rows costs one row per task.

    Null and empty texts are one content.  Rows that repeat a ``doc_id`` with
    the same text stay or go together, unless ``row`` names a column that
    numbers the rows: then exactly one row of each content stays.  Other
    columns are ignored.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, and ``row`` if given.
    """
    own = [row] if row else []
    rank = F.struct((-(prefer if prefer is not None else F.lit(0))).alias("r"), F.isnull("doc_id").alias("unnamed"), F.col("doc_id"), *own)
    content = squeezed()
    hashed = materialize(spark, docs.select(
        "doc_id", *own, rank.alias("rank"), digest(content).alias("digest"),
        F.sha2(content, 256).alias("text_sha256")), "content_hashes")
    chosen = [F.count("*").alias("group_size"), F.min("rank").alias("first")]
    groups = materialize(spark, hashed.groupBy("digest").agg(*chosen).where("group_size > 1"), "repeated_hashes")
    small = broadcast_if_small(groups)

    texts = docs.select("doc_id", rank.alias("rank"), digest(content).alias("digest"), content.alias("content"))
    compared = texts.join(small.select("digest"), "digest", "left_semi").groupBy("digest", "content").count()
    mixed = materialize(spark, compared.groupBy("digest").count().where("count > 1").select("digest"), "mixed_hashes")
    if mixed.isEmpty():
        found = hashed.join(small, "digest", "left")
    else:
        same = texts.join(mixed, "digest", "left_semi")
        exact = same.groupBy("digest", "content").agg(*chosen).select(
            "digest", F.sha2("content", 256).alias("text_sha256"), "group_size", "first")
        found = hashed.join(mixed, "digest", "left_anti").join(small, "digest", "left").unionByName(
            hashed.join(exact, ["digest", "text_sha256"]))
    keep = F.when(F.isnotnull("first"), F.col("first.doc_id")).otherwise(F.col("doc_id"))
    kept = F.coalesce(F.col("first")[row] == F.col(row), F.lit(True)) if row else F.col("doc_id").eqNullSafe(keep)
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        kept.alias("kept"), "text_sha256", *own)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents; the longest original text stays."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return mark_copies(spark, docs, prefer=F.coalesce(F.length("text"), F.lit(0)))
