"""The prefix tree of conversations, compared with one built from written-out conversations."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wardflow.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, a string, owner string"


def made_up_conversations(seed: int, n: int) -> list[tuple]:
    """Rows made up for the test: shared beginnings, copies, null turns, roles and texts, and repeated rows."""
    draw = random.Random(seed)
    rows = []
    for c in range(n):
        if c % 17 == 5:
            continue
        for t in range(draw.choice([1, 2, 3, 6, 9])):
            text = draw.choice(["hello", "hi", "", None, f"own {c} {t}", "é" * draw.randrange(1, 5)])
            rows.append((c * (1 if c < n // 2 else 3), None if t == 0 and c % 5 == 0 else t, draw.choice(["user", None, "assistant"]), text))
    rows += rows[:7]
    rows += [(450, t, "user", f"step {t % 3}") for t in range(300)]
    return rows


def plain_tree(rows, base, head):
    turns = defaultdict(list)
    for c, t, role, text in rows:
        turns[c].append(((t is not None, t or 0), role or "", text or ""))
    own = {c: [x[1:] for x in sorted(r)] for c, r in turns.items()}
    built = {c: own.get(base(c), [])[:head(c)] + t[head(c):] for c, t in own.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, t in built.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
            if d:
                children[tuple(t[:d - 1])].add(tuple(t[:d]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(node[-1][1]) * (len(members[node]) - 1) if node else 0)
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(m) if len(built[c]) == len(node)).encode()).hexdigest())
                  for node, m in members.items())


def found(tree):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in tree.collect())


def colliding(seed, *columns):
    """Hashes of few values with the first seeds, which must be noticed."""
    return trie.seeded_hash(seed, *columns) if seed >= 8 else F.pmod(trie.seeded_hash(seed, *columns), F.lit(20 if seed < 2 else 50))


@pytest.mark.parametrize(("rebuilt", "mark"), [(True, trie.seeded_hash), (False, trie.seeded_hash), (True, colliding)])
def test_tree_matches_one_of_written_out_conversations(spark, rebuilt, mark):
    rows = made_up_conversations(1, 260)
    conversations = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(7)
    conv = F.col("conv_id")
    if rebuilt:
        tree = trie.conversation_tree(spark, conversations, conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6, 5, mark)
        expected = plain_tree(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)
    else:
        tree, expected = trie.conversation_tree(spark, conversations, mark=mark), plain_tree(rows, lambda c: c, lambda c: 0)
    assert found(tree) == expected


def test_thousands_of_copies_end_in_one_node(spark):
    rows = [(c, 0, "user", "the same") for c in range(0, 6000, 2)]
    tree = trie.conversation_tree(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found(tree) == plain_tree(rows, lambda c: c, lambda c: 0)


def test_an_empty_table_and_rows_without_a_conversation_have_no_nodes(spark):
    for rows in ([], [(None, 1, "user", "lost", 1, "x", "y")]):
        assert trie.conversation_tree(spark, spark.createDataFrame(rows, SCHEMA)).count() == 0
