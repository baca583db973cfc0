"""Jobs over texts, compared with plain loops over small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wardflow.llm import contamination, exact, graph, mixing, passages, quality, simhash, suffixes, tokens

SCHEMA = "doc_id long, text string, source string, lang string, key string, digest long, n long, found string"


def made_up_words(seed: int, n: int, kinds: int = 300) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abdeiklmnorstuvé") for _ in range(2 + k % 7)) for k in (draw.randrange(kinds) for _ in range(n))]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, empty, null, short and long texts, made up for the tests."""
    shared = " ".join(made_up_words(1, 60))
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "One", 5: "a b c"}
    for k in range(6, 60):
        rows[k] = " ".join(made_up_words(k, 40 + k * 3))
    for k in range(60, 90):
        rows[k] = rows[6 + k % 4] + " " * (k % 3)
    for k in range(90, 110):
        words = rows[59].split()
        words[k] = "changed"
        rows[k] = " ".join(words)
    for k in range(110, 125):
        rows[k] = " ".join([*made_up_words(k, k - 100), shared, *made_up_words(k + 500, 20)])
    rows[125] = "again " * 200
    rows[126] = " ".join(made_up_words(7, 30_000))
    rows[127] = shared + " between " + shared
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like those that the jobs use inside."""
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 3}", "en", "x", 1, 2, "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


@pytest.mark.parametrize("digest", [exact.content_digest, lambda c: F.unhex(F.lpad(F.hex(F.length(c) % 7), 4, "0"))])
def test_exact_copies_match_a_plain_grouping_even_when_hashes_collide(spark, docs, texts, digest):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    marked = exact.mark_copies(spark, docs, F.coalesce(F.length("text"), F.lit(0)), digest)
    assert by_id(marked, "keep_id", "group_size", "kept", "text_sha256") == expected


def test_copies_without_an_id_do_not_save_the_others(spark):
    rows = [(None, "same text"), (1, "same text"), (2, "same text"), (3, "sametext"), (None, "a long  one"), (4, "a long one"), (None, "single")]
    marked = exact.mark_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), F.length("text"))
    assert sorted((r.doc_id or 0, r.group_size, r.kept) for r in marked.collect()) == [
        (0, 1, True), (0, 2, True), (0, 4, False), (1, 4, True), (2, 4, False), (3, 4, False), (4, 2, False)]


def test_covering_masks_miss_every_small_set_of_bits():
    draw = random.Random(3)
    for bits in (1, 2, 4):
        masks = simhash.covering_masks(bits)
        for _ in range(2000):
            changed = sum(1 << b for b in draw.sample(range(64), bits))
            assert any(not m & changed for m in masks)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    prints = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    expected = {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert by_id(simhash.near_duplicates(spark, docs), "fingerprint", "component_id") == expected


def test_dense_clouds_of_fingerprints_are_linked_whole(spark):
    draw = random.Random(5)
    prints = {0} | {sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 9))) for _ in range(700)}
    order = {f: n for n, f in enumerate(sorted(prints))}
    group = dict(order)
    codes = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    labels = np.arange(len(codes))
    for _ in range(len(codes)):
        new = np.where(near, labels[None, :], len(codes)).min(1)
        if (new == labels).all():
            break
        labels = new
    group = {n: int(x) for n, x in enumerate(labels)}
    rows = [(f - (1 << 64) if f >> 63 else f, n) for f, n in order.items()]
    linked = simhash.link_fingerprints(spark, spark.createDataFrame(rows, "fp long, node long"), 4)
    found = {n: n for n in group} | {r.node: r.component for r in linked.collect()}
    assert found == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(spark, links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("window", [35, 20, 7])
def test_repeated_passages_match_a_count_of_all_windows(spark, docs, texts, window):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    expected = {}
    for i, w in words.items():
        out = [False] * len(w)
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k:k + window])] > 1:
                out[k:k + window] = [True] * window
        expected[i] = (len(w), sum(out), b" ".join(x for x, o in zip(w, out, strict=True) if not o))
    got = by_id(passages.remove_repeats(spark, docs, window), "n_words", "n_removed", "kept_text")
    assert {i: (a, b, bytes(c)) for i, (a, b, c) in got.items()} == expected


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_spliced_counts_equal_whole_encodings(spark, docs, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(tokenizer_json())

    def ends(text):
        return [end for _, end in encoder.encode(text, add_special_tokens=False).offsets]

    odd = ["x" * 5000, "word  " * 900, "é ñ　日本語 " * 300, "a<|endoftext|>b 12 345's \n\n " * 150, " " * 3000, "ab " * 999 + "y" * 900, "a\x1c.\x1d b\x85\xa0c\u2003d " * 200]
    for text in [*odd, texts[126], texts[125], ""]:
        stretches = tokens.StretchCounts(lambda new: encoder.encode_batch(new, add_special_tokens=False))
        assert stretches.total(text) == len(encoder.encode(text, add_special_tokens=False))
        for piece, overlap in ((200, 20), (333, 5), (1000, 100)):
            assert tokens.spliced_count(ends, text, piece, overlap) == len(encoder.encode(text, add_special_tokens=False))
    counted = by_id(tokens.count_tokens(docs, tokenizer_json(), 512), "n_bytes", "n_tokens", "over_limit")
    whole = {i: len(encoder.encode(t or "", add_special_tokens=False)) for i, t in texts.items()}
    assert counted == {i: (len((t or "").encode()), whole[i], whole[i] > 512) for i, t in texts.items()}


def test_benchmark_passages_are_found_with_few_edits(spark):
    items = [" ".join(made_up_words(900 + k, 12 + 3 * k, 10_000)).replace("é", "e") for k in range(12)]
    rows = []
    for k, item in enumerate(items):
        around = " ".join(made_up_words(k, 300, 10_000))
        edited = item[:10] + "#" + item[11:20] + item[21:]
        rows += [(10 * k, around), (10 * k + 1, f"{around}\n{item.upper()} {around}"), (10 * k + 2, edited), (10 * k + 3, item[:-1]),
                 (10 * k + 4, item[len(item) // 2:] + " " + around + " " + item[:len(item) // 2])]
    accented = "é ".join(made_up_words(77, 30, 10_000))
    docs = spark.createDataFrame([*rows, (998, None), (999, ""), (1000, accented.upper())], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, "short"), (60, accented)], "item_id long, text string")
    got = by_id(contamination.mark_contaminated(spark, docs, bench), "kept", "item_ids")
    for k, item in enumerate(items):
        assert got[10 * k + 1] == (False, [k]) and got[10 * k] == got[10 * k + 4] == (True, [])
        budget = len(item.encode()) // 20
        assert got[10 * k + 2][0] == (budget < 2) and got[10 * k + 3][0] == (budget < 1)
    assert got[998] == got[999] == (True, []) and got[1000] == (False, [60])
    assert contamination.mark_contaminated(spark, docs, bench.where("false")).where("not kept").count() == 0


def test_mix_meets_its_targets(spark, docs, texts):
    rows = mixing.mix(spark, docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r["size"] == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 3 * r["size"] for r in rows)
    words, targets = sum(r["size"] for r in rows), {r.target for r in rows}
    assert abs(sum(targets) - words) < 1e-6 * words
    for target in targets:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 0.02 * target + 20


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for k in range(900):
        words = made_up_words(k, 60, 5000)
        bad = k % 4 == 0
        if bad:
            words = [w + "$$$" for w in words] if k % 8 else [*words, "zzrude"]
        draw.shuffle(words)
        rows.append((k, " ".join(words), f"s{k % 5}", "en"))
        if k % 3:
            labels.append((k, 0 if bad and k % 8 else 1, int(bad and k % 8 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, None, None)], "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame([*labels, (1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    got = by_id(quality.score_quality(spark, docs, known), "kept")
    unseen = [k for k in range(0, 900, 3)]
    assert np.mean([got[k][0] == (k % 4 != 0) for k in unseen]) > 0.95
    assert len(got) == 901
    assert quality.score_quality(spark, docs, known.where("false")).where("kept").count() == 901


def test_suffix_tree_predicts_unseen_texts(spark):
    draw = random.Random(2)
    parts = ("ton", "era", "and", "sho", "lik", "mur")
    rows = [(k, " ".join("".join(draw.choices(parts, k=draw.choice((1, 2, 3)))) for _ in range(200)), k % 5 == 1) for k in range(300)]
    docs = spark.createDataFrame([*rows, (998, None, True), (999, "", False)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in suffixes.score_texts(spark, docs).collect()}
    seen = Counter(w for _, t, out in rows if not out for w in [*t.split(), "\n"]) + Counter(["\n"])
    total, distinct = sum(seen.values()), len(seen)
    letters = Counter("".join(t for _, t, _ in rows))
    for k, text, _ in rows[:20]:
        words = [*text.split(), "\n"]
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert abs(got[k].base_score - base) < 1e-3 * abs(base)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (201, sum(seen[w] > 0 for w in words), total)
        assert got[k].score > 0.5 * sum(np.log10(letters[c] / letters.total()) for c in text)
    assert got[998].n_tokens == got[999].n_tokens == 1


def test_suffix_tree_predicts_unseen_texts_better_than_single_words(spark):
    # Made-up phrases of two words, the second of which follows from the first.
    draw = random.Random(2)
    phrases = [" ".join("".join(draw.choices("abdeiklmnorstuv", k=5)) for _ in range(2)) for _ in range(60)]
    rows = [(k, " ".join(draw.choice(phrases) for _ in range(100)), k % 5 == 1) for k in range(300)]
    scored = suffixes.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


def test_contexts_reach_back_six_bytes(spark):
    # Made-up words in which only the sixth byte back tells the last one.
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choice(("axxxxxa", "bxxxxxb")) for _ in range(200)), k % 5 == 1) for k in range(100)]
    scored = suffixes.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    assert all(r.score > -1.2 * 200 * np.log10(2) for r in scored)


def plain_chances(lines: list[bytes]) -> Callable[[bytes, int], float]:
    """The tree's rule written as a recursion over dictionaries."""
    seen: dict[bytes, Counter] = {}
    for line in lines:
        for at in range(suffixes.DEPTH, len(line)):
            for length in range(suffixes.DEPTH + 1):
                seen.setdefault(line[at - length:at], Counter())[line[at]] += 1

    @cache
    def chance(context: bytes, symbol: int) -> float:
        shorter = chance(context[1:], symbol) if context else 1 / 256
        counts = seen.get(context, Counter())
        total = counts.total()
        if total < (suffixes.MIN_COUNT if context else 1):
            return shorter
        gain = sum(n * np.log(n / total / (chance(context[1:], s) if context else 1 / 256)) for s, n in counts.items())
        if gain < 0.5 * len(counts) * np.log(total):
            return shorter
        left = suffixes.ESCAPE * len(counts)
        return (counts[symbol] + left * shorter) / (total + left)

    return chance


def test_scores_equal_those_of_a_plain_tree(spark):
    rows = [(k, " ".join(made_up_words(k, 60, 40)), k % 5 == 1) for k in range(40)] + [(90, "", False), (91, None, True)]
    got = {r.doc_id: r.score for r in suffixes.score_texts(
        spark, spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(3)).collect()}
    line = {k: next(suffixes.pieces((t or "").encode(), 1 << 20)) for k, t, _ in rows}
    chance = plain_chances([line[k] for k, _, held_out in rows if not held_out])
    for k, text in line.items():
        expected = sum(np.log10(chance(text[at - suffixes.DEPTH:at], text[at])) for at in range(suffixes.DEPTH, len(text)))
        assert got[k] == pytest.approx(expected, rel=1e-5)


def even(keys: np.ndarray) -> np.ndarray:
    return np.full(len(keys), 1 / 256)


def test_chances_of_all_next_bytes_sum_to_one():
    line = next(suffixes.pieces(b"ab abc abd " * 50, 1 << 20))
    contexts = [int.from_bytes(context, "little") for context in (b" abc ab", b"zzzzzab", b"qqqqqqq")]
    asked = np.array([low + (s << 56) for low in contexts for s in range(256)], np.uint64)
    seen = suffixes.grams(line, np.array([len(line)]))
    keys, place = np.unique(np.concatenate([seen, asked]), return_inverse=True)
    chances = suffixes.grow(keys, np.bincount(place[:len(seen)], minlength=len(keys)), suffixes.DEPTH, 0, even)
    for low in contexts:
        assert abs(chances[(keys & np.uint64((1 << 56) - 1)) == low].sum() - 1) < 1e-9


def test_a_context_counts_however_small_its_share_of_the_corpus():
    keys = np.array(sorted(int.from_bytes(b, "little") for b in (b" rarely!", b" common.")), np.uint64)
    rare = keys == int.from_bytes(b" rarely!", "little")
    assert suffixes.grow(keys, np.where(rare, 30, 10 ** 9), suffixes.DEPTH, 0, even)[rare] > 0.9


def test_scores_do_not_depend_on_the_size_of_blocks_and_buckets(spark, docs):
    rows = docs.withColumn("held_out", F.col("doc_id") % 5 == 1)
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    whole = by_id(suffixes.score_texts(spark, rows), *columns)
    small = by_id(suffixes.score_texts(spark, rows, block_bytes=700, bucket_bytes=9000), *columns)
    assert len(small) == len(whole)
    assert all(small[i] == pytest.approx(whole[i], rel=1e-5) for i in whole)


def test_held_out_documents_score_better_than_with_single_words(spark):
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    scored = suffixes.document_scores(spark, os.path.join(folder, "sf0.01")).where("held_out")
    tree, words = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert tree > words


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id long, text string")
    for df in (exact.mark_copies(spark, none), simhash.near_duplicates(spark, none), passages.remove_repeats(spark, none, 35),
               tokens.count_tokens(none, tokenizer_json(), 512), contamination.mark_contaminated(spark, none, bench),
               mixing.mix(spark, none), quality.score_quality(spark, none, labels),
               suffixes.score_texts(spark, none.withColumn("held_out", F.lit(False)))):
        assert df.count() == 0


def test_repeated_and_null_ids_do_not_break_any_job(spark):
    text = " ".join(made_up_words(4, 80))
    rows = spark.createDataFrame([(None, text, None, None), (None, None, "s", None), (1, text, "s", "en"), (1, text, "s", "en"),
                                  (1, "other", None, "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([(1, text)], "item_id long, text string")
    for df in (exact.mark_copies(spark, rows), simhash.near_duplicates(spark, rows), passages.remove_repeats(spark, rows, 35),
               tokens.count_tokens(rows, tokenizer_json(), 512), contamination.mark_contaminated(spark, rows, bench),
               mixing.mix(spark, rows), quality.score_quality(spark, rows, labels),
               suffixes.score_texts(spark, rows.withColumn("held_out", F.lit(False)))):
        assert df.count() == 5


def test_sorted_numbers_are_restored_from_fewer_bytes():
    draw = np.random.default_rng(3)
    keys = np.unique(np.concatenate([draw.integers(0, 2 ** 64, 50, np.uint64), draw.integers(97, 110, (20_000, 8), np.uint8).view(np.uint64).ravel(),
                                     np.array([0, 1, 2 ** 64 - 1], np.uint64)]))
    for part in (keys, keys[:1], keys[-1:], keys[5:9]):
        assert np.array_equal(suffixes.restore_sorted(suffixes.squeeze_sorted(part)), part)
    assert len(suffixes.squeeze_sorted(keys)) < 0.95 * len(suffixes.squeeze(keys))


def test_sorting_order_matches_a_plain_sort():
    draw = np.random.default_rng(4)
    for keys in (draw.integers(0, 2 ** 64, 5000, np.uint64), draw.integers(0, 50, 5000, np.uint64) << np.uint64(20), np.array([7], np.uint64)):
        order = suffixes.sorting_order(keys)
        assert np.array_equal(np.sort(order), np.arange(len(keys)))
        assert np.array_equal(keys[order], np.sort(keys))
