"""Drawing the documents that look most like a target corpus.

Words and runs of words are features, hashed into buckets.  A bucket that the
target uses more than the corpus adds to a document's weight.  Documents are
drawn without replacement in proportion to their weights, by the largest sums
of log weight and Gumbel noise.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import in_slices, text_bytes
from wardflow.operators.ordering import in_order
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

# Frequent words and pairs that tasks get with their checksums, and the length from which none is kept.
HEAD_FEATURES = 65_536
HEAD_BYTES = 64
# A task counts this many features by name before it passes them on, and these occur often enough to pass on by name.
COUNTED_FEATURES = 200_000
FREQUENT = 64
BLOCK_BYTES = 1 << 20

# Letters A-Z in lower case; 0-9, a-z and all bytes beyond ASCII as they are; anything else ends a word.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class Checksums(dict):
    """CRC-32 of frequent words; others are computed when asked for."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Head(NamedTuple):
    """The CRC-32 states of frequent words and of frequent pairs of words."""
    words: Checksums
    pairs: dict[tuple[bytes, bytes], int]


def word_blocks(text: bytes, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """The words of a text in blocks, each led by the last ``overlap`` words before it, and how many these are."""
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else -1
        end = len(text) if end < 0 else end
        words = before + text[at:end].translate(LETTERS).split()
        yield words, len(before)
        at, before = end, words[len(words) - overlap:] if overlap and len(words) > overlap else words if overlap else []


def run_checksums(words: list[bytes], known: int, max_words: int, head: Head, least: int = 1) -> Iterator[np.ndarray]:
    """CRC-32 of all runs of ``least`` to ``max_words`` words that end after the first ``known``, by length.

    A run's checksum goes on from that of the run without its last word.
    """
    states = list(map(head.words.__getitem__, words))
    for size in range(1, max_words + 1):
        if size == 2:
            known_pair = head.pairs.get
            states = [crc32(b" " + b, s) if (c := known_pair((a, b))) is None else c
                      for s, a, b in zip(states, words, words[1:], strict=False)]
        elif size > 2:
            states = [crc32(b" " + w, s) for s, w in zip(states, words[size - 1:], strict=False)]
        if size >= least:
            yield np.array(states[max(0, known - size + 1):], np.int64)


def count_features(spark: SparkSession, docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """How often features occur in all texts: frequent ones by name, the others by bucket.

    Returns ``feature, bucket, n``.  Tasks count words and pairs by name.
    Those that a task sees often keep their name, so that they can be sent to
    the tasks that score; the rest are hashed at once.  A feature may be
    counted in both ways, and in several rows; the sum is exact.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head, named, totals = Head(Checksums(), {}), Counter(), np.zeros(buckets, np.int64)

        def passed_on() -> pd.DataFrame:
            often = []
            for feature, n in named.items():
                name = feature if isinstance(feature, bytes) else b" ".join(feature)
                if n >= FREQUENT and len(name) <= HEAD_BYTES:
                    often.append((name, crc32(name) % buckets, n))
                else:
                    totals[crc32(name) % buckets] += n
            named.clear()
            return pd.DataFrame(often, columns=["feature", "bucket", "n"])

        for rows in batches:
            for text in rows["text"]:
                for words, known in word_blocks(text, max_words - 1):
                    named.update(words[known:] if known else words)
                    if max_words > 1:
                        named.update(zip(words[max(0, known - 1):], words[max(1, known):], strict=False))
                    if max_words > 2:
                        for states in run_checksums(words, known, max_words, head, least=3):
                            np.add.at(totals, states % buckets, 1)
                    if len(named) > COUNTED_FEATURES:
                        yield passed_on()
        yield passed_on()
        used = np.flatnonzero(totals)
        yield pd.DataFrame({"feature": None, "bucket": used, "n": totals[used]})

    return materialize(spark, docs.select(text_bytes().alias("text")).mapInPandas(count, "feature binary, bucket long, n long")
                       .groupBy("feature", "bucket").agg(F.sum("n").alias("n")), "feature_counts")


def bucket_totals(counts: DataFrame, buckets: int) -> np.ndarray:
    """The number of features in each bucket."""
    totals = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """What a feature of each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    buckets, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return [math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
            for s, t in zip(map(float, corpus), map(float, target), strict=True)]


def importance_sample(spark: SparkSession, docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000,
                      percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Weigh all ``docs(doc_id, text)`` by likeness to the texts of ``target`` and draw ``percent`` of them.

    Features are all runs of one to ``max_words`` words.  Only documents of
    at least ``min_words`` words are drawn.  Null texts are empty and weigh
    nothing.  The noise depends on the id and ``seed`` only, so reruns agree;
    documents without an id share one draw, and rank last among equal scores.
    Repeated rows are documents of their own.  Other columns are ignored.
    With an empty target, features that are rare in the corpus weigh most.

    The scoring tasks get the checksums of at most 65,536 frequent words and
    pairs, counted over the whole corpus; they compute those of all others.

    Returns ``doc_id, n_features, weight, score, rank``; ``rank`` is null
    unless drawn.
    """
    counts = count_features(spark, docs, max_words, buckets)
    per_bucket = gains(bucket_totals(counts, buckets), bucket_totals(count_features(spark, target, max_words, buckets), buckets))
    frequent = counts.where(F.col("feature").isNotNull()).select("feature").orderBy(F.desc("n"), "feature").limit(HEAD_FEATURES)
    shared = spark.sparkContext.broadcast((per_bucket, [bytes(r.feature) for r in frequent.collect()]))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain, names = np.array(shared.value[0], np.int64), shared.value[1]
        head = Head(Checksums((n, crc32(n)) for n in names if b" " not in n),
                    {tuple(n.split(b" ")): crc32(n) for n in names if b" " in n})
        for rows in in_slices(batches):
            sums = []
            for text in rows["text"]:
                n_words = n_features = weight = 0
                for words, known in word_blocks(text, max_words - 1):
                    n_words += len(words) - known
                    for states in run_checksums(words, known, max_words, head):
                        n_features += len(states)
                        weight += int(gain[states % buckets].sum())
                sums.append((n_words, n_features, weight))
            yield pd.concat([rows[["doc_id"]], pd.DataFrame(sums, columns=["n_words", "n_features", "weight"])], axis=1)

    weighed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), text_bytes().alias("text")).mapInPandas(
        weigh, "doc_id string, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(spark, weighed.select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("enough"), F.monotonically_increasing_id().alias("row")), "scored")
    n_drawn = scored.where("enough").count() * percent // 100
    order = [F.desc("enough"), F.desc("score"), F.col("doc_id").asc_nulls_last(), "n_features", "row"]
    placed = in_order(spark, scored, order, ["doc_id", "n_features", "weight", "score", "enough"])
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("enough") & (F.col("place") <= n_drawn), F.col("place")).alias("rank"))


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of all documents, preferring those that read like the benchmark."""
    return importance_sample(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, data_dir, "benchmark", ["text"]))
