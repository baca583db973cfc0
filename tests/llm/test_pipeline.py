"""Stages from raw documents to a training mix, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from urllib.parse import urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from wardflow.llm import contamination, mixing
from wardflow.sources.sinks import materialize

SCHEMA = "doc_id long, text string, source string"


def test_one_row_of_each_repeated_document_stays(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "a b", "s"), (None, "c", "s"), (None, "c", "s"), (2, "d", "s"), (1, "e", "s")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, "a b", "s"), (None, "c", "s"), (2, "d", "s"), (1, "e", "s")])


def test_the_mix_takes_each_row_as_often_as_planned(spark):
    rows = [(k // 4 if k % 5 else None, " ".join(["word"] * (5 + k % 7)) + f" {k}", f"s{k % 3}") for k in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    planned = mixing.mix(spark, docs).agg({"copies": "sum", "taken": "sum"}).first()
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert (len(mixed), sum(len(r.text.split()) for r in mixed)) == (planned["sum(copies)"], planned["sum(taken)"])
    assert max(Counter(r.text for r in mixed).values()) <= 3 and any(r.doc_id is None for r in mixed)


EXTRA = "doc_id long, text string, source string, lang string, row_number long, copies string, `of` long, copy long, score string"


def made_up_documents() -> list[tuple]:
    """Rows made up for the test: good, bad, copied and leaked texts, many without an id or with one id for several."""
    draw = random.Random(8)
    rows = []
    for k in range(400):
        good = k % 4 != 0
        words = [f"{'fine' if good else 'junk'}{draw.randrange(60)}" for _ in range(80)]
        rows.append((None if k % 3 == 0 else k // 2 if k % 3 == 1 else k, " ".join(words), f"s{k % 2}", "en", k, "x", 1, 2, "y"))
    return rows


def write_tables(spark, folder, rows):
    leak = " ".join(f"question{k}" for k in range(30))
    docs = [*rows, (None, f"before {leak} after", "s0", "en", 1, "x", 1, 2, "y"), (7, leak, "s0", "en", 1, "x", 1, 2, "y")]
    spark.createDataFrame(docs, EXTRA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(None, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    known = {i: "fine" in t for i, t in ((r[0], r[1]) for r in rows) if i is not None}
    spark.createDataFrame([(i, int(g), 0) for i, g in known.items()], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    return leak


def test_each_stage_decides_by_row_and_keeps_all_columns(spark, tmp_path):
    rows = made_up_documents()
    leak = write_tables(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    def texts(df):
        assert df.columns[:len(docs.columns)] == docs.columns
        return [r.text for r in df.collect()]

    clean = texts(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)))
    assert Counter(clean) == Counter(r[1] for r in rows)
    near = [(5, "a b c d e f", "s"), (None, "a b c d e f", "s"), (3, "A b c d e f", "s"), (3, "another text that stays here", "s")]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(near, SCHEMA), "").collect()
    assert sorted(map(tuple, left)) == sorted(near[2:])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "_copy"]
    kept = {r.text for r in result.collect()}
    assert kept and kept <= {r[1] for r in rows if "fine" in r[1]} and not any(leak in t for t in kept)


def test_results_do_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch):
    passage, short = " ".join(f"word{k}" for k in range(20)), "what is the time"
    docs = spark.createDataFrame([(1, f"x {passage} y"), (1, "clean"), (None, f"so, {short} now"), (None, "clean too"), (2, f"{short}s"), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, passage), (None, short), (6, "is"), (7, passage + " and more that no text has " * 3)], "item_id long, text string")
    for size in (contamination.INDEX_BYTES, 200):
        monkeypatch.setattr(contamination, "INDEX_BYTES", size)
        marked = contamination.mark_contaminated(spark, docs, items).collect()
        assert sorted(((r.doc_id, r.kept, r.item_ids) for r in marked), key=str) == sorted(
            [(1, False, [5]), (1, True, []), (None, False, [None]), (None, True, []), (2, True, []), (3, True, [])], key=str)


def test_numbered_documents_take_less_disk_than_usual(spark):
    """Made-up texts: the copy that each stage writes has the same rows and a denser codec than other tables."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[F.sha2((F.col("id") * k).cast("string"), 256) for k in (3, 5, 7)]).alias("text"))
    rows, row = corpus_pipeline.numbered(spark, docs)
    plain = materialize(spark, rows, "plain")
    size = lambda df: sum(os.path.getsize(urlparse(f).path) for f in df.inputFiles())
    assert rows.drop(row).exceptAll(docs).count() == 0 and rows.select(row).distinct().count() == 3000
    assert size(rows) < 0.8 * size(plain)
