"""Near duplicates by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.graph import connected_components
from wardflow.llm.text import broadcast_if_small, text_bytes
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

SEED = 42
PIECE = 1 << 16


def fingerprint(text: bytes, n_words: int) -> int:
    """Bitwise majority over the 64-bit hashes of a text's word shingles, as a signed number.

    A text with fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - n_words + 1)
    for at in range(0, total, PIECE):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[k:k + n_words]), SEED)
                           for k in range(at, min(at + PIECE, total))], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, n_words: int) -> DataFrame:
    """``doc_id, fp`` of every document."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fp": [fingerprint(t, n_words) for t in rows["text"]]})
    return docs.select("doc_id", text_bytes().alias("text")).mapInPandas(scan, "doc_id long, fp long")


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks of which one misses every set of ``max_bits`` of the 64 positions.

    Each position gets a non-zero vector of ``max_bits + 1`` bits, and each
    non-zero vector v gives the mask of the positions whose vector has an odd
    product with v.  The vectors of ``max_bits`` positions leave a dimension
    free, so some v is orthogonal to them all: its mask keeps none of them.
    """
    n = (2 << max_bits) - 1
    masks = (sum(1 << i for i in range(64) if ((i % n + 1) & v).bit_count() & 1) for v in range(1, n + 1))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Components of distinct fingerprints ``fp, node`` linked at ``max_bits`` or fewer differing bits.

    Every such pair shares a bucket of some covering mask.  First, neighbours
    in the order of their bits are linked within each bucket, which joins most
    of a dense cloud without looking at its pairs.  Then only members outside
    their bucket's largest component so far are compared with the rest.

    Returns ``node, component`` of linked nodes.
    """
    buckets = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m)))
                                  for i, m in enumerate(covering_masks(max_bits))]))
    placed = prints.select(buckets.alias("bucket"), "fp", "node")
    shared = materialize(spark, placed.groupBy("bucket").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"))
                         .where("lo < hi").select("bucket"), "shared_buckets")
    members = materialize(spark, placed.join(broadcast_if_small(shared, 32), "bucket"), "bucket_members")

    run = Window.partitionBy("bucket", F.shiftright("fp", 56)).orderBy("fp")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.lag("fp").over(run))) <= max_bits
    first = materialize(spark, connected_components(spark, members.select(
        F.col("node").alias("a"), F.lag("node").over(run).alias("b"), near.alias("near"))
        .where("near").select("a", "b")), "first_components")

    known = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (known.groupBy("bucket", "component").count().groupBy("bucket")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "largest"))
    split = materialize(spark, known.join(largest, "bucket"), "open_buckets")
    other = split.select("bucket", F.col("fp").alias("fp2"), F.col("component").alias("b"))
    rest = (split.where("component <> largest").join(other, "bucket")
            .where((F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= max_bits) & F.expr("component <> b"))
            .select(F.col("component").alias("a"), "b").distinct())
    second = connected_components(spark, rest)
    nodes = first.unionByName(second.select("node", F.col("node").alias("component"))).distinct()
    joined = nodes.join(second.select(F.col("node").alias("component"), F.col("component").alias("final")),
                        "component", "left")
    return joined.groupBy("node").agg(F.min(F.coalesce("final", "component")).alias("component"))


def near_duplicates(spark: SparkSession, docs: DataFrame, n_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Equal fingerprints are collapsed before any comparison, so thousands of
    copies count once.  Null texts are empty; empty texts have fingerprint
    zero and are linked like any other.  Other columns are ignored.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id``
    (the smallest ``doc_id`` in the group).
    """
    found = materialize(spark, fingerprints(docs, n_words), "fingerprints")
    prints = materialize(spark, found.groupBy("fp").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")),
                         "distinct_fingerprints")
    linked = link_fingerprints(spark, prints.where("node is not null").select("fp", "node"), max_bits)
    groups = materialize(spark, prints.join(linked, "node", "left").where("n > 1 or component is not null")
                         .select("fp", F.coalesce("component", "node").alias("component_id")), "fingerprint_groups")
    return found.join(broadcast_if_small(groups), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]), 4, 4)
