"""A prefix tree of conversations that were rebuilt from shared beginnings.

A rebuilt conversation is the head of a base conversation followed by the
rest of its own turns.  It is never written out.  Each turn is stored once and
known by its hash.  A sequence of turns is fingerprinted by a product in a
commutative group: the exclusive or of one hash per turn, taken over the turn
and its depth.  So the fingerprint of a rebuilt beginning is the product of a
base's head and a run of own turns, wherever Spark keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.text import broadcast_if_small, turn_order
from wardflow.operators.ordering import in_order
from wardflow.sources.sinks import materialize
from wardflow.sources.tables import read_table

NODE = ["depth", "fx", "fy"]
IDS_IN_PIECE = 512
NO_IDS = hashlib.sha256(b"").hexdigest()


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """A 64-bit hash that differs from seed to seed."""
    return F.xxhash64(F.lit(seed), *columns)


class Collision(Exception):
    """Two different turns or sequences of turns share a hash."""


def stored_turns(spark: SparkSession, conversations: DataFrame, seed: int, mark: Callable[..., Column]) -> DataFrame:
    """Each turn's hashes ``a, b``, its length and its place among all turns.

    Turns of equal hashes are compared by role and whole text; only texts
    whose hash repeats are shuffled for it.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"))
    hashed = turns.select("*", mark(seed, "role", "text").alias("a"), mark(seed + 1, "text", "role").alias("b"))
    _, role, start, tie = turn_order()
    ordered = in_order(spark, hashed.select("conv_id", "turn", role.alias("role"), start.alias("start"), tie.alias("tie"), "a", "b",
                                            F.length("text").cast("long").alias("n")),
                       ["conv_id", F.col("turn").asc_nulls_first(), "role", "start", "tie"], ["conv_id", "a", "b", "n"])
    repeated = materialize(spark, ordered.groupBy("a", "b").count().where("count > 1").select("a", "b"), "repeated_turns")
    contents = hashed.join(broadcast_if_small(repeated), ["a", "b"], "left_semi").groupBy("a", "b", "role", "text").count()
    if not contents.groupBy("a", "b").count().where("count > 1").isEmpty():
        raise Collision
    return ordered


def rebuilt_steps(spark: SparkSession, turns: DataFrame, base: Column, head: Column, max_head: int,
                  seed: int, mark: Callable[..., Column]) -> DataFrame:
    """One row per rebuilt conversation and depth, from depth 0 to its ``length``.

    ``fx, fy`` fingerprint the turns so far, ``a, b, n`` are the hashes and
    length of the last one and ``chars`` the length of all so far.  Running
    products are taken per task; a conversation that spans several tasks gets
    the products of its earlier tasks from a table of at most one row a task.
    """
    convs = materialize(spark, turns.groupBy("conv_id").agg(
        F.min("place").alias("first"), F.count("*").alias("n_turns"),
        (F.min("part") < F.max("part")).alias("split")), "conversations")
    keys = [mark(seed + 2, "depth", "a", "b").alias("x"), mark(seed + 3, "depth", "b", "a").alias("y")]
    fields = ["depth", "fx", "fy", "a", "b", "n", "chars"]

    asked = convs.select(base.alias("conv_id")).distinct()
    starts = broadcast_if_small(materialize(spark, convs.join(asked, "conv_id", "left_semi").select("conv_id", "first"), "bases"))
    so_far = Window.partitionBy("conv_id").orderBy("depth")
    heads = (turns.join(starts, "conv_id").withColumn("depth", F.col("place") - F.col("first") + 1).where(F.col("depth") <= max_head)
             .select("*", *keys).select("conv_id", F.struct(
                 "depth", F.bit_xor("x").over(so_far).alias("fx"), F.bit_xor("y").over(so_far).alias("fy"),
                 "a", "b", "n", F.sum("n").over(so_far).alias("chars")).alias("step"))
             .groupBy(F.col("conv_id").alias("base")).agg(F.sort_array(F.collect_list("step")).alias("steps")))
    none = F.struct(*[F.lit(0).cast("long").alias(c) for c in fields])
    taken = F.concat(F.array(none), F.coalesce(F.slice("steps", 1, F.col("head")), F.array().cast(f"array<struct<{','.join(c + ':bigint' for c in fields)}>>")))
    plans = convs.select("*", base.alias("base"), head.cast("int").alias("head")).join(heads, "base", "left").select(
        "conv_id", "first", "n_turns", "split", "head", taken.alias("taken"))
    plans = materialize(spark, plans.withColumn("length", F.size("taken") - 1 + F.greatest(
        F.col("n_turns") - F.col("head"), F.lit(0))), "rebuilding")

    size = F.size("taken") - 1
    last = F.element_at("taken", -1)
    own = turns.join(broadcast_if_small(plans.where(F.col("n_turns") > F.col("head")).select(
        "conv_id", "split", "length", (F.col("first") + F.col("head") - size).alias("first"), size.alias("size"),
        last["fx"].alias("hx"), last["fy"].alias("hy"), last["chars"].alias("before"))), "conv_id")
    own = own.withColumn("depth", F.col("place") - F.col("first") + 1).where(F.col("depth") > F.col("size")).select("*", *keys)
    products = [F.bit_xor("x"), F.bit_xor("y"), F.sum("n")]
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = own.where("split").groupBy("conv_id", "part").agg(*[p.alias(c) for p, c in zip(products, ["x", "y", "n"], strict=True)])
    carried = carried.select("conv_id", "part", *[p.over(earlier).alias(c) for p, c in zip(products, ["cx", "cy", "cn"], strict=True)])
    in_task = Window.partitionBy("part", "conv_id").orderBy("place")
    local = own.select("*", *[p.over(in_task).alias(c) for p, c in zip(products, ["fx", "fy", "chars"], strict=True)])

    def product(*parts: str) -> Column:
        total = F.coalesce(F.col(parts[0]), F.lit(0))
        for p in parts[1:]:
            total = total.bitwiseXOR(F.coalesce(F.col(p), F.lit(0)))
        return total

    rest = local.join(F.broadcast(carried), ["conv_id", "part"], "left").select(
        "conv_id", "length", "depth", product("fx", "hx", "cx").alias("fx"), product("fy", "hy", "cy").alias("fy"),
        "a", "b", "n", (F.col("chars") + F.col("before") + F.coalesce("cn", F.lit(0))).alias("chars"))
    shared = plans.select("conv_id", "length", F.inline("taken")).select(rest.columns)
    return materialize(spark, shared.unionByName(rest), "rebuilt_turns")


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node of the ids in ``ends(depth, fx, fy, conv_id)``, ascending and joined by commas.

    Ids are joined in pieces of at most 512.  A digest must read its input in
    order, so the pieces of a node that has several stream through one task,
    which holds one batch of pieces at a time.
    """
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    pieces = materialize(ends.sparkSession, pieces, "ids_by_node")
    counted = pieces.groupBy(*NODE).agg(F.count("*").alias("n"), F.min("ids").alias("ids"))
    several = counted.where("n > 1").select(*NODE)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for rows in batches:
            done = []
            for *key, ids in rows[[*NODE, "ids"]].itertuples(index=False):
                if key != node:
                    if node:
                        done.append([*node, state.hexdigest()])
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([[*node, state.hexdigest()]], columns=[*NODE, "ends_sha256"])

    streamed = pieces.join(several, NODE, "left_semi").repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return counted.where("n = 1").select(*NODE, F.sha2("ids", 256).alias("ends_sha256")).unionByName(
        streamed.mapInPandas(digest, "depth long, fx long, fy long, ends_sha256 string"))


def grow_tree(spark: SparkSession, steps: DataFrame, seed: int, mark: Callable[..., Column]) -> DataFrame:
    """The tree's nodes from all rebuilt steps.

    Sums over subtrees need no walk down the tree.  Every node belongs to its
    smallest member, and a conversation owns its nodes from some depth on:
    above it, its turns are stored by smaller conversations.  So a subtree's
    savings are its members' turns above their own nodes, and its leaves are
    the members that own the leaf in which they end.
    """
    nodes = materialize(spark, steps.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("deepest"),
        F.min("a").alias("a"), F.min("b").alias("b"),
        ((F.min("a") < F.max("a")) | (F.min("b") < F.max("b"))).alias("mixed")), "nodes")
    if not nodes.where("mixed").isEmpty():
        raise Collision
    shared = materialize(spark, nodes.where("n_convs > 1").select(*NODE, F.col("conv_id").alias("owner"), "deepest"), "shared_nodes")
    small = broadcast_if_small(shared)
    met = materialize(spark, steps.join(small, NODE).select(
        *NODE, "conv_id", "length", "owner", "deepest", "chars", (F.col("chars") - F.col("n")).alias("before")), "shared_steps")

    foreign, ends = F.col("owner") != F.col("conv_id"), F.col("depth") == F.col("length")
    owned = materialize(spark, met.groupBy("conv_id").agg(
        F.count_if(foreign).alias("own_from"), F.coalesce(F.max(F.when(foreign, F.col("chars"))), F.lit(0)).alias("stored"),
        (1 - F.max(F.when(ends & (foreign | (F.col("deepest") > F.col("depth"))), 1).otherwise(0))).alias("leaf")), "owned_nodes")
    below = F.col("depth") + 1
    sums = met.join(broadcast_if_small(owned), "conv_id").groupBy(*NODE).agg(
        F.count_if((F.col("own_from") <= below) & (F.col("length") >= below)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("stored") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    sums = sums.join(digest_of_ids(met.where(ends).select(*NODE, "conv_id")), NODE, "left")

    up = [(F.col("depth") - 1).alias("depth"), F.col("fx").bitwiseXOR(mark(seed + 2, "depth", "a", "b")).alias("fx"),
          F.col("fy").bitwiseXOR(mark(seed + 3, "depth", "b", "a")).alias("fy")]
    parents = small.select(F.struct(*NODE).alias("up"), F.col("owner").alias("parent"))
    linked = nodes.withColumn("up", F.struct(*up)).join(parents, "up", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")))
    alone = linked.where("n_convs = 1").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("deepest") > F.col("depth")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("deepest") == F.col("depth"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_IDS).alias("ends_sha256"))
    together = linked.where("n_convs > 1").join(sums, NODE).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))
    return alone.unionByName(together)


def conversation_tree(spark: SparkSession, conversations: DataFrame, base: Column | None = None, head: Column | None = None,
                      max_head: int = 0, mark: Callable[..., Column] = seeded_hash) -> DataFrame:
    """The prefix tree of ``conversations(conv_id, turn, role, text)``.

    ``base`` and ``head``, computed from ``conv_id``, rebuild a conversation:
    the first ``head`` turns (at most ``max_head``) of conversation ``base``
    replace its own first ``head`` turns.  A missing base gives none.  By
    default conversations stay as they are.

    Turns are ordered by ``turn``, null first, then by role, the beginning of
    the text and its hash.  Null roles and texts are empty.  Repeated rows are
    repeated turns.  Rows without a ``conv_id`` belong to no conversation and
    are left out; other columns are ignored.  An empty table has no nodes.
    If a hash turns out to stand for two things, all are taken anew with other seeds.

    Returns one row per distinct beginning: its smallest member ``conv_id``,
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters not stored twice, over its subtree) and
    ``ends_sha256`` of the ids that end there.
    """
    base, head = F.col("conv_id") if base is None else base, F.lit(0) if head is None else head
    seed = 0
    while True:
        try:
            turns = stored_turns(spark, conversations, seed, mark)
            return grow_tree(spark, rebuilt_steps(spark, turns, base, head, max_head, seed, mark), seed, mark)
        except Collision:
            seed += 4


def conversation_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of all conversations, each opened by up to five turns of the first of its hundred."""
    conv = F.col("conv_id")
    return conversation_tree(spark, read_table(spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]),
                             conv - conv % 100, F.crc32(conv.cast("string").cast("binary")) % 6, max_head=5)
