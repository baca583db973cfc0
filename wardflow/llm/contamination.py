"""Documents that hold benchmark passages, also slightly edited ones."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

Q = 12
# Passages of fewer bytes must match exactly, as whole words.
EDITED_BYTES = 32
EDIT_RATE = 0.05
INDEX_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20


def normalized(text: bytes) -> bytes:
    """Words joined by one space."""
    return b" ".join(text.split())


def lowered() -> Column:
    """The text in lower case, accented letters too; null counts as empty."""
    return F.lower(F.coalesce(F.col("text"), F.lit("")))


def gram_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every run of 12 bytes."""
    n = len(text) - Q + 1
    if n < 1:
        return np.empty(0, np.uint64)
    head = np.ndarray(n, "<u8", text, strides=(1,))
    tail = np.ndarray(n, "<u4", text, 8, strides=(1,))
    mixed = head * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= (tail.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def edits_within(pattern: bytes, text: bytes, budget: int) -> bool:
    """Whether ``pattern`` matches some part of ``text`` with at most ``budget`` edits.

    Aligns along the diagonals that ``text`` leaves room for, one pattern
    byte at a time.
    """
    if pattern in text:
        return True
    width = max(1, len(text) - len(pattern) + 1) + 2 * budget
    padded = np.frombuffer(b"\n" * budget + text + b"\n" * (budget + width), np.uint8)
    steps, costs = np.arange(width), np.zeros(width, np.int64)
    for i, byte in enumerate(pattern):
        same = costs + (padded[i:i + width] != byte)
        same[:-1] = np.minimum(same[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(same - steps) + steps
        if costs.min() > budget:
            return False
    return True


def whole_words(pattern: bytes, text: bytes, start: int, end: int) -> bool:
    """Whether ``pattern`` stands in ``text[start:end]`` without cutting a word at either side."""
    at = text.find(pattern, start, end)
    while at >= 0:
        after = at + len(pattern)
        if (at == 0 or text[at - 1] in b" \n") and (after == len(text) or text[after] in b" \n"):
            return True
        at = text.find(pattern, at + 1, end)
    return False


class PassageIndex:
    """The q-grams of a block of benchmark passages, and the search for them."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.items = items
        self.sizes = np.array([len(t) for _, t in items], np.int64)
        self.budgets = np.where(self.sizes < EDITED_BYTES, 0, self.sizes * EDIT_RATE).astype(np.int64)
        self.shift = 2 * int(self.sizes.max())  # keeps diagonals positive
        hashes = [gram_hashes(t) for _, t in items]
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        offset = np.concatenate([np.arange(len(h)) for h in hashes])
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.owner, self.offset = owner[order], offset[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.grams >> np.uint64(42)] = True

    def search(self, block: bytes) -> Iterator[tuple[int, int]]:
        """``(item, place)`` of every passage within its edit budget of a part of ``block``; the place lies inside the part.

        An edit spoils at most q of a passage's q-grams, so a part within the
        budget shares a known number of them, all on diagonals no farther
        apart than the budget.  Bands of twice that width that overlap by half
        hold them together.  Only bands with enough shared q-grams are aligned.
        """
        grams = gram_hashes(block)
        places = np.flatnonzero(self.seen[grams >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.grams, grams[places]), len(self.grams) - 1)
        hit = self.grams[at] == grams[places]
        places, at = places[hit], at[hit]
        times = self.count[at]
        entry = np.repeat(self.first[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.owner[entry], np.repeat(places, times) - self.offset[entry] + self.shift
        step = self.budgets[item] + 1
        band = diagonal // step
        keys, shared = np.unique(np.concatenate([(item << 40) + band, (item << 40) + band - 1]), return_counts=True)
        item, band = keys >> 40, keys & ((1 << 40) - 1)
        needed = self.sizes[item] - Q + 1 - Q * self.budgets[item]
        for i, b in zip(item[shared >= needed], band[shared >= needed], strict=True):
            budget, size = int(self.budgets[i]), int(self.sizes[i])
            low = int(b) * (budget + 1) - self.shift
            start = max(0, low - budget)
            part = block[start:max(0, low + 2 * (budget + 1) + size + budget)]
            if size < EDITED_BYTES:
                if whole_words(self.items[i][1], block, start, start + len(part)):
                    yield int(i), low + size // 2
            elif edits_within(self.items[i][1], part, budget):
                yield int(i), low + budget + size // 2


def find_passages(docs: DataFrame, items: list[tuple[int | None, bytes]]) -> DataFrame:
    """``doc_id, item_ids`` of every document; the ids of passages found, ascending, null for any without an id."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex(shared.value)
        gap = b"\n" * (2 * int(index.budgets.max()) + 2)
        for rows in batches:
            found: list[set[int | None]] = [set() for _ in range(len(rows))]
            texts, starts, size = [], [], 0
            for k, text in enumerate(rows["text"]):
                texts.append(normalized(text))
                starts.append(size)
                size += len(texts[-1]) + len(gap)
                if size >= BLOCK_BYTES or k == len(rows) - 1:
                    base = k + 1 - len(texts)
                    for item, place in index.search(gap.join(texts)):
                        found[base + int(np.searchsorted(starts, place, "right")) - 1].add(index.items[item][0])
                    texts, starts, size = [], [], 0
            yield pd.DataFrame({"doc_id": rows["doc_id"], "item_ids": [sorted(f, key=lambda i: (i is None, i or 0)) for f in found]})

    return docs.select("doc_id", lowered().cast("binary").alias("text")).mapInPandas(scan, "doc_id long, item_ids array<long>")


def mark_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the documents that hold a passage of ``benchmark(item_id, text)``.

    Case and white space don't matter, and one byte in 20 may differ.
    Passages of fewer than 32 bytes must occur as they are, as whole words;
    those of fewer than 12, a word or two, say nothing and aren't searched.
    The benchmark is searched in blocks of at most 4 MB, each sent
    to all tasks; a larger benchmark takes more passes over the documents.
    Null texts are empty and clean.  Rows may repeat, also with one id and
    different texts; other columns are ignored.  A passage without an id is
    found too, and listed as null.

    Returns ``doc_id, kept`` (clean) ``, item_ids``.
    """
    text = F.trim(F.regexp_replace(lowered(), r"[\x20\x09-\x0D]+", " "))
    size = F.octet_length(text).cast("long")
    items = benchmark.select("item_id", text.alias("text"), size.alias("size"))
    items = materialize(spark, items.where(F.col("size") >= Q).withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(1 << 20))), "passages")
    blocks = 1 + (items.agg(F.sum("size")).first()[0] or 0) // (INDEX_BYTES // 2)
    rows = docs.select("doc_id", "text")
    if blocks > 1:
        # Results of several passes are put together by row.
        numbered = materialize(spark, rows.withColumn("row", F.monotonically_increasing_id()), "numbered_texts")
        rows = numbered.select(F.col("row").alias("doc_id"), "text")
    parts = []
    for k in range(blocks):
        block = items.where(F.col("block") % blocks == k).orderBy("item_id", "text").select("item_id", "text").collect()
        if block:
            parts.append(find_passages(rows, [(r.item_id, normalized(r.text.encode())) for r in block]))
    if not parts:
        return docs.select("doc_id", F.lit(True).alias("kept"), F.array().cast("array<long>").alias("item_ids"))
    found = parts[0]
    if blocks > 1:
        found = reduce(DataFrame.unionByName, parts).groupBy(F.col("doc_id").alias("row")).agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        found = numbered.select("row", "doc_id").join(found, "row")
    return found.select("doc_id", (F.size("item_ids") == 0).alias("kept"), "item_ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for the passages of the benchmark."""
    return mark_contaminated(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
