"""Quality of documents, learned by two classifiers that teach each other.

One classifier sees the words of a text.  The other sees what a crawler
records about a page without reading it: source, language, and the form of
the text (length, lines, capitals, symbols, repeated words).
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import in_slices, text_bytes
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

# Bounds of the training sample, in documents.
LABELLED_ROWS = 8_000
UNLABELLED_ROWS = 4_000
ROUNDS = 3
SURE = 0.98
WIDTH = 1 << 18
WORDS_ONLY = bytes.maketrans(string.punctuation.encode() + string.ascii_uppercase.encode(),
                             b" " * len(string.punctuation) + string.ascii_lowercase.encode())
FEATURES = "doc_id long, content binary, form binary"


def content_features(text: bytes) -> np.ndarray:
    """Hashes of the distinct words of a text and of their first four bytes."""
    words = set(text.translate(WORDS_ONLY).split())
    words |= {b"^" + w[:4] for w in words if len(w) > 4}
    return np.unique(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WIDTH).astype(np.int32)


def form_features(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Hashes of the source, the language and the form of a text, in steps."""
    words, n = text.split(), max(1, len(text))
    share = {
        "symbols": (n - len(text.translate(None, b"#$%&*|<>{}[]=+~^\\/@_"))) / n,
        "marks": (n - len(text.translate(None, b"!?.,;:"))) / n,
        "digits": (n - len(text.translate(None, string.digits.encode()))) / n,
        "capitals": (n - len(text.translate(None, string.ascii_uppercase.encode()))) / n,
        "repeats": 1 - len(set(words)) / max(1, len(words)),
    }
    facts = [f"{name}:{int(20 * value ** 0.5)}" for name, value in share.items()]
    facts += [f"size:{n.bit_length()}", f"words:{len(words).bit_length()}", f"lines:{text.count(10).bit_length()}",
              f"source:{source}", f"lang:{lang}"]
    return np.array(sorted(zlib.crc32(f.encode()) % WIDTH for f in facts), np.int32)


class LinearView:
    """Logistic regression over sets of hashed features.

    Each feature is scaled by how much more often it occurs in good or in bad
    documents, so that a few telling words outweigh many common ones.
    Features of fewer than three documents are left out.
    """

    def __init__(self, rows: list[np.ndarray], good: np.ndarray, steps: int = 60, decay: float = 3e-3):
        used, column = np.unique(np.concatenate(rows), return_inverse=True)
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        n_good = np.bincount(column, good[row], len(used))
        n_bad = np.bincount(column, minlength=len(used)) - n_good
        scale = np.log((n_good + 1) / (good.sum() + 2)) - np.log((n_bad + 1) / ((1 - good).sum() + 2))
        scale[n_good + n_bad < 3] = 0
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
        weights, bias, squares = np.zeros(len(used)), np.log(share / (1 - share)), np.full(len(used), 1e-8)
        for _ in range(steps):
            margin = bias + np.bincount(row, (weights * scale)[column], len(rows))
            error = (1 / (1 + np.exp(-margin)) - good) / len(rows)
            slope = np.bincount(column, error[row], len(used)) * scale + decay * weights
            squares += slope * slope
            weights -= 0.5 * slope / np.sqrt(squares)
            bias -= 2 * error.sum()
        self.weights, self.bias = np.zeros(WIDTH, np.float32), float(bias)
        self.weights[used] = weights * scale

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.bias + self.weights[r].sum(dtype=np.float64) for r in rows])


def fit_scores(columns: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights and offset of a logistic regression on few columns, by Newton steps."""
    data = np.column_stack([*columns, np.ones(len(good))])
    weights = np.zeros(data.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (chance - good) + 1e-2 * weights
        weights -= np.linalg.solve(data.T @ (data * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(len(weights)), slope)
    return weights


class QualityModel:
    """Two views of a document, trained together, and the weights that combine them."""

    def __init__(self, labelled: pd.DataFrame, pool: pd.DataFrame):
        """``labelled(content, form, good)`` and ``pool(content, form)``.

        In each round, a view labels the pool documents of which its
        calibrated probability is at least 0.98 either way, and the other
        view learns from them too.  Every fifth labelled row is kept from
        training: it calibrates the views and fits their combination.
        """
        good = labelled["good"].to_numpy(float)
        held = np.arange(len(labelled)) % 5 == 0
        views = ("content", "form")
        rows = {v: list(labelled[v]) for v in views}
        train = {v: ([r for r, h in zip(rows[v], held, strict=True) if not h], good[~held]) for v in views}
        lent: dict[str, tuple[list, np.ndarray]] = {v: ([], np.empty(0)) for v in views}
        for turn in range(ROUNDS):
            self.views = {v: LinearView(train[v][0] + lent[v][0], np.concatenate([train[v][1], lent[v][1]])) for v in views}
            if turn == ROUNDS - 1 or pool.empty:
                break
            for view, other in (views, views[::-1]):
                a, b = fit_scores([self.views[view].margins([r for r, h in zip(rows[view], held, strict=True) if h])], good[held])
                chance = 1 / (1 + np.exp(-np.clip(a * self.views[view].margins(list(pool[view])) + b, -30, 30)))
                sure = np.flatnonzero((chance >= SURE) | (chance <= 1 - SURE))
                lent[other] = ([pool[other].iloc[i] for i in sure], (chance[sure] > 0.5).astype(float))
        margins = [self.views[v].margins([r for r, h in zip(rows[v], held, strict=True) if h]) for v in views]
        self.calibrated = [fit_scores([m], good[held]) for m in margins]
        self.combine = fit_scores(self._columns(margins), good[held])

    def _columns(self, margins: list[np.ndarray]) -> list[np.ndarray]:
        """Both calibrated margins and the lower of them: one view's objection may be enough."""
        first, second = (np.clip(a * m + b, -12, 12) for m, (a, b) in zip(margins, self.calibrated, strict=True))
        return [first, second, np.minimum(first, second)]

    def score(self, content: list[np.ndarray], form: list[np.ndarray]) -> np.ndarray:
        """Probability that each document is fit for training."""
        columns = self._columns([self.views["content"].margins(content), self.views["form"].margins(form)])
        margin = np.column_stack([*columns, np.ones(len(content))]) @ self.combine
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _inputs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_bytes().alias("text"), "source", "lang")


def _features(rows: pd.DataFrame) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return ([content_features(t) for t in rows["text"]],
            [form_features(t, s, g) for t, s, g in zip(rows["text"], rows["source"], rows["lang"], strict=True)])


def training_rows(docs: DataFrame) -> pd.DataFrame:
    """The features of a bounded set of documents."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_slices(batches):
            content, form = _features(rows)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "content": [c.tobytes() for c in content],
                                "form": [f.tobytes() for f in form]})
    rows = pd.DataFrame(_inputs(docs).mapInPandas(scan, FEATURES).collect(), columns=["doc_id", "content", "form"])
    for view in ("content", "form"):
        rows[view] = [np.frombuffer(r, np.int32) for r in rows[view]]
    return rows.sort_values("doc_id", ignore_index=True)


def fit_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from at most 8,000 labelled and 4,000 unlabelled documents, chosen by a hash of their ids.

    A document is good if its ``quality`` is 1 and it isn't ``toxic``.  Labels
    with a null are left out; of contradicting labels the bad one counts.
    Returns None if the labels don't hold both kinds.
    """
    good = F.min(F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)).alias("good")
    known = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(good)
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().join(known, "doc_id", "left")
    order = F.xxhash64("doc_id")
    ids = materialize(spark, chosen.where("good is not null").orderBy(order, "doc_id").limit(LABELLED_ROWS).union(
        chosen.where("good is null").orderBy(order, "doc_id").limit(UNLABELLED_ROWS)), "training_ids")
    rows = training_rows(docs.join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi"))
    rows = rows.merge(ids.toPandas(), on="doc_id").drop_duplicates("doc_id")
    labelled = rows[rows["good"].notna()].reset_index(drop=True)
    if labelled.empty or min(labelled["good"][1::5].nunique(), labelled["good"][::5].nunique()) < 2:
        return None
    return QualityModel(labelled, rows[rows["good"].isna()].reset_index(drop=True))


def apply_quality(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """``doc_id, score, kept`` of every document by a fitted model; without one, scores are null and all are kept."""
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_slices(batches):
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": shared.value.score(*_features(rows))})

    return _inputs(docs).mapInPandas(scan, "doc_id long, score double").withColumn("kept", F.col("score") >= least)


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Score every document; those below ``least`` are rejected.

    Null texts are empty.  Without labels of both kinds nothing can be
    learned: scores are null and every document is kept.  Rows may repeat;
    other columns are ignored.

    Returns ``doc_id, score, kept``.
    """
    return apply_quality(docs, fit_quality(spark, docs, labels), least)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones."""
    return score_quality(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
