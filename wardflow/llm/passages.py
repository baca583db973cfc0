"""Passages that repeat anywhere in a corpus, found by doubling their length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import WordHashes, broadcast_if_small, in_slices, text_bytes
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

SHORTEST = 18
BUCKET_BYTES = 64 << 20
FLUSH = 1 << 18
TOP = np.uint64(2**64 - 1)
ASKED = "bucket long, docs binary, counts binary, places binary, hashes binary, told binary"
ANSWERED = "home long, docs binary, counts binary, places binary"


def doubled_lengths(window: int, shortest: int = SHORTEST) -> list[int]:
    """Lengths that about double up to ``window``, the first at most ``shortest``."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def sliding(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """``combine`` over every run of ``width`` values, from runs of half the length."""
    n, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values, size = combine(values[:-size], values[size:]), 2 * size
    return values[:n] if size == width else combine(values[:n], values[width - size:width - size + n])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def candidates(words: np.ndarray, window: int, length: int, previous: int, found: np.ndarray | None) -> tuple:
    """Places and hashes of the runs of ``length`` words to look up for one document.

    Each window of ``window`` words is represented by its run of smallest
    hash, so equal windows have equal representatives and neighbours mostly
    share one.  ``found`` lists the places of repeated runs of the
    ``previous`` length: windows whose representative isn't among them are
    out.  When ``length`` is ``window``, every window left represents itself.
    """
    runs, width = sliding(words, length, _pair), window - length + 1
    least = sliding(runs, width, np.minimum)
    if found is not None:
        old, span = sliding(words, previous, _pair), window - previous + 1
        marked = np.full(len(old), TOP)
        marked[found] = old[found]
        least = np.where(sliding(marked, span, np.minimum) == sliding(old, span, np.minimum), least, np.uint64(0))
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == runs)
    return places.astype(np.uint32), runs[places]


def _rows(key: np.ndarray, docs: np.ndarray, places: np.ndarray, hashes: np.ndarray | None) -> Iterator[tuple]:
    """Pack entries by ``key``: each row lists its documents, their entry counts, the places and the hashes."""
    order = np.argsort(key, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(order) else ():
        own = docs[part]
        first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        yield (int(key[part[0]]), own[first].tobytes(), np.diff(np.append(first, len(own))).tobytes(),
               places[part].tobytes(), b"" if hashes is None else hashes[part].tobytes())


def ask(docs: DataFrame, window: int, length: int, previous: int, buckets: int) -> DataFrame:
    """Look up runs by hash: one packed row for each bucket of hashes and block of documents.

    Runs that repeat within a block are settled there.  Their hash is told to
    its bucket once, so a passage that many documents share costs one entry a
    block.  ``docs`` has ``doc, text, found``.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache = WordHashes()
        ids, places, hashes, size = [], [], [], 0

        def flush() -> pd.DataFrame:
            doc = np.repeat(np.array(ids, np.int64), [len(p) for p in places])
            place, value = np.concatenate(places), np.concatenate(hashes)
            distinct, inverse, times = np.unique(value, return_inverse=True, return_counts=True)
            known = times[inverse] > 1
            bucket = (value % np.uint64(buckets)).astype(np.int64)
            rows = [(*r, b"") for r in _rows(bucket[~known], doc[~known], place[~known], value[~known])]
            rows += [(*r, b"") for r in _rows(doc[known] % buckets, doc[known], place[known], None)]
            told = distinct[times > 1]
            home = (told % np.uint64(buckets)).astype(np.int64)
            rows += [(int(b), b"", b"", b"", b"", told[home == b].tobytes()) for b in np.unique(home)]
            return pd.DataFrame(rows, columns=[c.split()[0] for c in ASKED.split(", ")])

        for rows in batches:
            for doc, text, found in zip(rows["doc"], rows["text"], rows["found"], strict=True):
                words = text.split()
                if len(words) < window:
                    continue
                old = None if found is None else np.frombuffer(found, np.uint32)
                place, value = candidates(cache.of(words), window, length, previous, old)
                ids.append(doc), places.append(place), hashes.append(value)
                size += len(place)
                if size >= FLUSH:
                    yield flush()
                    ids, places, hashes, size = [], [], [], 0
        if size:
            yield flush()

    return docs.mapInPandas(scan, ASKED)


def _read(rows: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column]), kind)


def answer(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The entries of one bucket that repeat, packed by the bucket that their document calls home."""
    asked, settled = rows[rows["hashes"].str.len() > 0], rows[(rows["hashes"].str.len() == 0) & (rows["docs"].str.len() > 0)]
    value, told = _read(asked, "hashes", np.uint64), _read(rows, "told", np.uint64)
    _, inverse, times = np.unique(np.concatenate([value, told, told]), return_inverse=True, return_counts=True)
    again = times[inverse[:len(value)]] > 1
    doc = np.repeat(_read(asked, "docs", np.int64), _read(asked, "counts", np.int64))[again]
    doc = np.concatenate([doc, np.repeat(_read(settled, "docs", np.int64), _read(settled, "counts", np.int64))])
    place = np.concatenate([_read(asked, "places", np.uint32)[again], _read(settled, "places", np.uint32)])
    return pd.DataFrame([r[:4] for r in _rows(doc % buckets, doc, place, None)], columns=[c.split()[0] for c in ANSWERED.split(", ")])


def gather(rows: pd.DataFrame, window: int | None) -> pd.DataFrame:
    """``doc, found`` of one home: sorted places, or with ``window`` the start and end of each stretch they cover."""
    doc, place = np.repeat(_read(rows, "docs", np.int64), _read(rows, "counts", np.int64)), _read(rows, "places", np.uint32)
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    found = []
    for places in np.split(place, first[1:]):
        if window:
            gap = np.flatnonzero(np.diff(places.astype(np.int64)) > window)
            places = np.column_stack([places[np.append(0, gap + 1)], places[np.append(gap, -1)] + np.uint32(window)])
        found.append(places.astype(np.uint32).tobytes())
    return pd.DataFrame({"doc": doc[first], "found": found})


def repeated_passages(spark: SparkSession, docs: DataFrame, window: int) -> DataFrame:
    """The stretches of words of ``docs(doc, text)`` covered by windows that start anywhere else too.

    Short runs are looked up first, one for several windows.  Only windows
    whose run repeats are looked up again at about twice the length, until
    the window's own length is reached or nothing is left.

    Returns ``doc, found`` (pairs of 32-bit start and end).
    """
    size = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    rows, previous = docs.withColumn("found", F.lit(None).cast("binary")), 0
    for length in doubled_lengths(window):
        answers = ask(rows, window, length, previous, buckets).groupBy("bucket").applyInPandas(
            partial(answer, buckets=buckets), ANSWERED)
        found = materialize(spark, answers.groupBy("home").applyInPandas(
            partial(gather, window=window if length == window else None), "doc long, found binary"), "repeated_runs")
        if length == window or found.isEmpty():
            return found
        rows, previous = docs.join(broadcast_if_small(found, F.length("found") + 64), "doc"), length
    return found


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    Words are runs of anything but ASCII white space.  Windows are judged on
    the input, and all their places count, those in the same document too.
    Null texts have no words.  Rows that repeat are copies of each other;
    other columns are ignored.

    Returns ``doc_id, n_words, n_removed, kept_text`` (words joined by one space).
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), text_bytes().alias("text"))
    found = repeated_passages(spark, keyed.select("doc", "text"), window)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in in_slices(batches):
            out = []
            for text, stretches in zip(rows["text"], rows["found"], strict=True):
                words, kept, at = text.split(), [], 0
                for start, end in np.frombuffer(stretches or b"", np.uint32).reshape(-1, 2).tolist():
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            yield pd.concat([rows["doc_id"], pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])], axis=1)

    joined = keyed.join(broadcast_if_small(found, F.length("found") + 64), "doc", "left")
    return joined.select("doc_id", "text", "found").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_text binary")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that repeat across or within all documents."""
    cut = remove_repeats(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]), 35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
