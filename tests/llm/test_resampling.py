"""Drawing documents by likeness to a target, compared with a plain loop over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from wardflow.llm import resampling

SCHEMA = "doc_id long, text string, weight string, row long, feature string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts(seed: int, n: int, kinds: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choice(["Word", "été", "x-", "a1,", "ÀB"]) + str(int(draw.random() ** 3 * kinds))
                     for _ in range(draw.randrange(1, 60))) for _ in range(n)]


def plain(rows, target, max_words, buckets, percent, min_words, seed):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(" ".join(words[i:i + k]).encode()) % buckets
                            for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in s}
    out = []
    for i, text in rows:
        n, found = features(text)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n >= min_words])
    enough = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1]))
    for k, r in enumerate(enough[:percent * len(enough) // 100]):
        r[4] = k + 1
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_draw_matches_a_plain_loop(spark, max_words):
    rows = list(enumerate(made_up_texts(1, 300, 400)))
    rows += [(None, "no id " * 30), (2**60 + 1, None), (400, ""), (401, "- , !"), (402, "the same " * 9000), (402, "the same " * 9000), (403, "Ω" * 5000)]
    target = [*made_up_texts(2, 30, 40), None]
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(k, x, "x", 1, "y") for k, x in enumerate(target)], SCHEMA)
    found = resampling.importance_sample(spark, docs, wanted, max_words, 500, 30, 10, 7)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, target, max_words, 500, 30, 10, 7)


@pytest.mark.parametrize("max_words", [1, 2, 3])
def test_blocks_of_a_long_text_hold_each_run_once(monkeypatch, max_words):
    text = " ".join(made_up_texts(3, 40, 50)).encode()
    head = resampling.Head(resampling.Checksums(), {})

    def runs():
        return Counter(int(c) for words, known in resampling.word_blocks(text, max_words - 1)
                       for states in resampling.run_checksums(words, known, max_words, head) for c in states)
    whole = runs()
    monkeypatch.setattr(resampling, "BLOCK_BYTES", 50)
    assert runs() == whole


def test_empty_tables_draw_nothing(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.importance_sample(spark, none, none).count() == 0
    some = resampling.importance_sample(spark, spark.createDataFrame([(1, "a " * 30, "x", 1, "y")], SCHEMA), none, percent=100)
    assert [r["rank"] for r in some.collect()] == [1]
