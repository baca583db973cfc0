"""Scores of texts under a probabilistic suffix tree over their bytes.

The tree predicts each byte from the longest state that ends the text so far.
States are contexts of up to seven bytes whose next bytes differ clearly from
what the next shorter context predicts.

The tree grows with the corpus and no task holds all of it.  Blocks of texts
send each distinct byte with its context once to a bucket, chosen by the last
three context bytes.  A bucket thus sees all longer contexts that end alike, grows
their part of the tree and answers each block with the chances it asked for.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.text import text_bytes
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

# A byte and its context fill a 64-bit number: the context in the low bytes, its oldest byte lowest, the byte itself on top.
DEPTH = 7
# Contexts up to this length, at most 2^16, are known to every task.
SHORT = 2
MIN_COUNT = 2
# Chances that a state leaves to the next shorter one, as occurrences per distinct next byte.
ESCAPE = 3.0
BLOCK_BYTES = 5 << 20
BUCKET_BYTES = 8 << 20
END = b"\n"
WORD, GRAM = 0, 1
BLOCK = ("block long, rows binary, doc_ids binary, no_id binary, held_out boolean, sizes binary, text binary, "
         "n_bytes long, starts binary, start_counts binary")
SCORED = ("row long, doc_id long, no_id boolean, held_out boolean, n_tokens long, n_known long, word_sum double, score double, "
          "total long, distinct long")


def pieces(text: bytes, size: int) -> Iterator[bytes]:
    """The lower-cased words of a text and its end, after a start of empty lines.

    Longer texts are cut before a space about every ``size`` bytes.  Each
    piece begins with the last bytes of the one before, as context.
    """
    line = END * DEPTH + b" ".join(text.lower().split()) + END
    at = DEPTH
    while len(line) - at > size and (cut := line.find(b" ", at + size)) > 0:
        yield line[at - DEPTH:cut]
        at = cut
    yield line[at - DEPTH:]


def piece_words(piece: bytes) -> list[bytes]:
    """The words of a piece, and the end of the text as one more if the piece holds it."""
    return piece[DEPTH:].split() + [END] * piece.endswith(END)


def grams(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """Each byte of joined pieces with its context, as a number."""
    keep = np.ones(len(text), bool)
    for k in range(1, DEPTH + 1):
        keep[np.cumsum(sizes) - k] = False
    return np.ndarray(len(text), "<u8", text + b"\0" * 8, strides=(1,))[keep]


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and the place of each element among them."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    return ordered[first], np.cumsum(first) - 1


def tally(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(first)
    return ordered[starts], np.diff(starts, append=len(ordered))


def sorting_order(keys: np.ndarray) -> np.ndarray:
    """The places of 64-bit numbers in ascending order.

    Two plain sorts, of the low and then the high bytes of each number joined
    with its place, take less time than one that moves places along.
    """
    if len(keys) >= 1 << 24:
        return np.argsort(keys)
    place = np.arange(len(keys), dtype=np.uint64)
    low = keys << np.uint64(40) | place
    low.sort()
    low &= np.uint64((1 << 40) - 1)
    order = low.view(np.int64)
    high = keys[order] >> np.uint64(24) << np.uint64(24) | place
    high.sort()
    high &= np.uint64((1 << 24) - 1)
    return order[high.view(np.int64)]


def grow(keys: np.ndarray, n: np.ndarray, depth: int, least: int, shorter: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The chance of every byte after its context of ``depth`` bytes, for sorted distinct ``keys`` seen ``n`` times.

    ``shorter`` gives the chances after contexts of ``least - 1`` bytes.  From
    there on, a context is a state if the likelihood it gains over the next
    shorter one outweighs the number of its distinct next bytes (Schwarz's
    criterion).  A state mixes its own shares with the chances of the shorter
    one; other contexts predict what the shorter one does.
    """
    levels = [(keys, n, None)]
    for _ in range(depth - least):
        fewer, place = runs(levels[-1][0] >> np.uint64(8))
        levels.append((fewer, np.bincount(place, levels[-1][1], len(fewer)), place))
    chance = shorter(levels[-1][0] >> np.uint64(8))
    for length in range(least, depth + 1):
        keys, n, _ = levels[depth - length]
        if length > least:
            chance = chance[levels[depth - length + 1][2]]
        context, _ = pd.factorize(keys & np.uint64((1 << (8 * length)) - 1))
        total, distinct = np.bincount(context, n), np.bincount(context, n > 0)
        gain = np.bincount(context, n * np.log(np.maximum(n, 1) / chance)) - total * np.log(np.maximum(total, 1))
        state = (total >= MIN_COUNT) & (gain >= 0.5 * distinct * np.log(np.maximum(total, 1)))
        left = ESCAPE * distinct
        own = (n + left[context] * chance) / np.maximum(total + left, 1)[context]
        chance = np.where(state[context], own, chance)
    return chance


def squeeze(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte: first all their lowest bytes, at last all their highest."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def restore(parts: pd.Series, kind: type) -> list[np.ndarray]:
    """The numbers of each squeezed part."""
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(zstandard.decompress(p), np.uint8).reshape(size, -1).T).view(kind).ravel() for p in parts]


def squeeze_sorted(keys: np.ndarray) -> bytes:
    """Compress sorted 64-bit numbers: of each only the bytes up to the highest one that differs from the number before."""
    changed = np.full(len(keys), np.uint64(2 ** 64 - 1))
    changed[1:] = keys[1:] ^ keys[:-1]
    given = [changed >= np.uint64(1 << 8 * k) for k in range(8)]
    digits = keys.view(np.uint8).reshape(-1, 8)
    return zstandard.compress(b"".join([np.int64(len(keys)).tobytes(), np.sum(given, axis=0, dtype=np.uint8).tobytes(),
                                        *(digits[g, k].tobytes() for k, g in enumerate(given))]), 1)


def restore_sorted(part: bytes) -> np.ndarray:
    """The numbers that ``squeeze_sorted`` compressed."""
    data = np.frombuffer(zstandard.decompress(part), np.uint8)
    n = int(data[:8].view(np.int64)[0])
    n_given, at = data[8:8 + n], 8 + n
    digits = np.empty((n, 8), np.uint8)
    for k in range(8):
        place = np.cumsum(n_given > k)
        digits[:, k] = data[at - 1 + place]
        at += int(place[-1])
    return digits.view(np.uint64).ravel()


def questions(block: bytes, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """What a compressed block looks up: hashes of words, then bytes with their contexts, and how many each piece has.

    Here the newest byte of the context is on top and the byte to predict is
    lowest, so that sorting puts contexts that end alike together.
    """
    text, numbers, ends = zstandard.decompress(block), defaultdict(count().__next__), np.cumsum(sizes)
    words = [np.fromiter(map(numbers.__getitem__, piece_words(text[end - size:end])), np.int64) for end, size in zip(ends, sizes, strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    del numbers
    yield WORD, hashes[np.concatenate(words)], np.array([len(w) for w in words])
    codes = grams(text, sizes)
    yield GRAM, codes << np.uint64(8) | codes >> np.uint64(56), sizes - DEPTH


def pack(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack ``docs(doc_id, no_id, held_out, text)`` into blocks of pieces, with counts of bytes after short contexts.

    Texts that are held out have blocks of their own.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40
        held: dict[bool, list[tuple]] = {False: [], True: []}
        size, n_blocks, n_rows = {False: 0, True: 0}, 0, 0

        def flush(held_out: bool) -> pd.DataFrame:
            rows, ids, no_id, lines = zip(*held[held_out], strict=True)
            sizes, text = np.array([len(p) for p in lines]), b"".join(lines)
            starts, place = runs(np.sort((grams(text, sizes) >> np.uint64(8 * (DEPTH - SHORT))).astype(np.uint32)))
            n = np.zeros(len(starts), np.int64) if held_out else np.bincount(place)
            held[held_out], size[held_out] = [], 0
            return pd.DataFrame([(first + n_blocks, np.array(rows, np.int64).tobytes(), np.array(ids, np.int64).tobytes(),
                                  np.array(no_id, bool).tobytes(), held_out, sizes.tobytes(), zstandard.compress(text, 3), len(text),
                                  starts.tobytes(), n.tobytes())], columns=[c.split()[0] for c in BLOCK.split(", ")])

        for rows in batches:
            for doc_id, no_id, held_out, text in rows.itertuples(index=False, name=None):
                for piece in pieces(text, block_bytes):
                    held[held_out].append((first + n_rows, doc_id, no_id, piece))
                    size[held_out] += len(piece)
                    if size[held_out] >= block_bytes:
                        yield flush(held_out)
                        n_blocks += 1
                n_rows += 1
        for held_out in held:
            if held[held_out]:
                yield flush(held_out)
                n_blocks += 1

    return docs.select("doc_id", "no_id", "held_out", "text").mapInPandas(scan, BLOCK)


def short_counts(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted bytes with contexts of two bytes, at most 2^24, and how often texts to learn from hold them."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            place, keys = pd.factorize(np.frombuffer(b"".join(rows["starts"]), np.uint32))
            n = np.bincount(place, np.frombuffer(b"".join(rows["start_counts"]), np.int64), len(keys))
            yield pd.DataFrame({"key": keys.astype(np.int64), "n": n.astype(np.int64)})

    found = blocks.select("starts", "start_counts").mapInPandas(scan, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n")).toArrow().sort_by("key")
    return found["key"].to_numpy().astype(np.uint64), found["n"].to_numpy()


def bucket_starts(keys: np.ndarray, n: np.ndarray, buckets: int) -> dict[int, np.ndarray]:
    """The lowest key of each bucket, for words and for bytes.

    Buckets of bytes are ranges of the last three context bytes with about
    equal counts.  Any three bytes in a row are counted in ``keys, n``.
    """
    share = np.arange(buckets) / buckets
    least = np.zeros(buckets, np.uint64)
    if len(keys):
        least[1:] = keys[np.minimum(np.searchsorted(np.cumsum(n), share[1:] * n.sum()), len(keys) - 1)] << np.uint64(40)
    return {WORD: (share * 2.0 ** 64).astype(np.uint64), GRAM: least}


def ask(blocks: DataFrame, least: dict[int, np.ndarray]) -> DataFrame:
    """One row for each block and bucket: the keys to look up and how often texts to learn from hold them."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, text, sizes, held_out in rows.itertuples(index=False, name=None):
                for kind, keys, _ in questions(text, np.frombuffer(sizes, np.int64)):
                    keys.sort()
                    distinct, n = tally(keys)
                    n = n.astype(np.uint32) * np.uint32(not held_out)
                    at = np.append(np.searchsorted(distinct, least[kind]), len(distinct))
                    yield pd.DataFrame([(kind, bucket, block, squeeze_sorted(distinct[a:b]), squeeze(n[a:b]))
                                        for bucket, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if a < b],
                                       columns=["kind", "bucket", "block", "keys", "n"])

    return blocks.select("block", "text", "sizes", "held_out").mapInPandas(
        scan, "kind int, bucket long, block long, keys binary, n binary")


def answer(rows: pd.DataFrame, short) -> pd.DataFrame:
    """The values of all keys that blocks ask of one bucket, in their order.

    Bytes get the log10 of their chance.  Words get their count in texts
    to learn from.  The first row also tells how many words the bucket counts,
    and how many distinct ones.
    """
    parts, kind = [restore_sorted(k) for k in rows["keys"]], rows["kind"].iloc[0]
    asked = np.concatenate(parts)
    if kind == GRAM:
        asked = asked >> np.uint64(8) | asked << np.uint64(56)
    keys, place = np.unique(asked, return_inverse=True)
    n = np.bincount(place, np.concatenate(restore(rows["n"], np.uint32)), len(keys))
    if kind == WORD:
        values = n.astype(np.int64)
    else:
        known, chances = short.value
        values = np.log10(grow(keys, n, DEPTH, SHORT + 1, lambda k: chances[np.searchsorted(known, k)])).astype(np.float32)
        # Rounded to 16 significant bits, a relative error below 1e-5, as exact ones hardly compress.
        values = ((values.view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    first = (np.arange(len(rows)) == 0) & (kind == WORD)
    return pd.DataFrame({"kind": kind, "bucket": rows["bucket"], "block": rows["block"],
                         "answers": [squeeze(v) for v in np.split(values[place], cuts)],
                         "total": np.where(first, int(n.sum()), 0), "distinct": np.where(first, int((n > 0).sum()), 0)})


def add_up(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The sums of each piece of a block.

    The totals of words that its buckets sent along are passed on with the first piece.
    """
    found, block = {}, blocks.iloc[0]
    answers = answers.sort_values("bucket")
    for kind, keys, lengths in questions(block["text"], np.frombuffer(block["sizes"], np.int64)):
        given = np.concatenate(restore(answers["answers"][answers["kind"] == kind], np.int64 if kind == WORD else np.float32))
        if kind == WORD:
            given = np.where(given > 0, np.log10(given + 0.5), np.nan)
        order = sorting_order(keys)
        keys.sort()
        values = np.empty(len(keys))
        values[order] = np.repeat(given, tally(keys)[1])
        starts = np.cumsum(lengths) - lengths
        known = ~np.isnan(values)
        found[kind] = lengths, np.add.reduceat(known.astype(np.int64), starts), np.add.reduceat(np.where(known, values, 0.0), starts)
    return pd.DataFrame({
        "row": np.frombuffer(block["rows"], np.int64), "doc_id": np.frombuffer(block["doc_ids"], np.int64),
        "no_id": np.frombuffer(block["no_id"], bool), "held_out": block["held_out"],
        "n_tokens": found[WORD][0], "n_known": found[WORD][1], "word_sum": found[WORD][2], "score": found[GRAM][2],
        **{c: np.where(np.arange(len(found[WORD][0])) == 0, answers[c].sum(), 0) for c in ("total", "distinct")}})


def score_texts(spark: SparkSession, docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Score every text of ``docs(doc_id, text, held_out)`` with what the others teach.

    ``score`` is the log10 probability of the text's words, single spaces
    between them and its end.  ``base_score`` is that of independent words
    with half a count added to each.  Null texts are empty: they consist of
    their end.  Rows with a null ``held_out`` are held out.  Rows may repeat
    and lack an id; other columns are ignored.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    blocks = materialize(spark, pack(docs.select(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
        F.coalesce("held_out", F.lit(True)).alias("held_out"), text_bytes().alias("text")), block_bytes), "text_blocks")
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // bucket_bytes)
    keys, n = short_counts(blocks)
    short = spark.sparkContext.broadcast((keys, grow(keys, n, SHORT, 0, lambda k: np.full(len(k), 1 / 256))))
    answers = ask(blocks, bucket_starts(keys, n, buckets)).groupBy("kind", "bucket").applyInPandas(
        lambda rows: answer(rows, short), "kind int, bucket long, block long, answers binary, total long, distinct long")
    sums = materialize(spark, blocks.select("block", "rows", "doc_ids", "no_id", "held_out", "sizes", "text").groupBy("block").cogroup(
        answers.groupBy("block")).applyInPandas(add_up, SCORED), "piece_scores")
    n, v = sums.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    whole = sums.groupBy("row", "doc_id", "no_id", "held_out").agg(
        *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "word_sum", "score")))
    base = (F.col("word_sum") + (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(0.5))
            - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (v + 1))))
    return whole.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "held_out", "n_tokens", "n_known",
                        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, by a checksum of the id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]).withColumn("held_out", held_out))
