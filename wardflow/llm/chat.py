"""Conversations written out in a chat format, with the spans that a model should learn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.templates import Template, Written, many_lines, unescape
from wardflow.llm.text import turn_order
from wardflow.sources.sinks import materialize

CHAT_FORMAT = """{% for turn in turns %}<|im_start|>{{ turn.role | line }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>
{% endfor %}{% if ask %}<|im_start|>assistant
{% endif %}"""

PIECE_CHARS = 1 << 20
PIECE = ["conv", "part", "piece", "whole", "n_turns", "text", "spans"]
DIGESTS = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def format_conversations(spark: SparkSession, conversations: DataFrame, source: str = CHAT_FORMAT,
                         settings: dict[str, str | bool] | None = None) -> DataFrame:
    """Render ``conversations(conv_id, turn, role, text)`` with a template and write the result.

    Turns are ordered by ``turn``, null first, then by role and text.  Null
    roles and texts are empty, and repeated rows are repeated turns.  Rows
    without a ``conv_id`` form one conversation.  Other columns are ignored;
    an empty table gives no rows.

    A conversation is one row unless it holds over a million characters or
    was sorted by several tasks; then it goes on in further rows.  Returns
    ``conv`` (the id as text, or empty), ``part, piece`` (their order),
    ``whole`` (known to be the only row), ``n_turns, text`` and ``spans``, the
    start and end in ``text`` of each part to learn.
    """
    settings = {"ask": False} if settings is None else settings
    template = Template(source, settings)
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("step"))
    if template.frames:
        ids = conversations.select("conv_id").distinct()
        turns = turns.unionByName(ids.withColumn("step", F.explode(F.array(F.lit(0), F.lit(2)))), allowMissingColumns=True)
    order = [F.col("conv_id").asc_nulls_first(), "step", *turn_order()]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "step", "role", "text", F.spark_partition_id().alias("part"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = Template(source, settings)
        steps = [ready.opening, ready.turn, ready.closing]
        conv, out, n_turns, piece, first, part = None, Written(), 0, 0, True, 0

        def finished(whole: bool) -> list:
            return [conv, part, piece, whole, n_turns, "".join(out.parts), out.spans]

        for rows in batches:
            done, size = [], 0
            for name, step, role, text, part in rows.itertuples(index=False):
                new = name != conv
                if conv is not None and (new or out.size >= PIECE_CHARS):
                    done.append(finished(new and not first and piece == 0))
                    size += out.size
                    piece, first, out, n_turns = 0 if new else piece + 1, first and not new, Written(), 0
                    if size >= 16 * PIECE_CHARS:
                        yield pd.DataFrame(done, columns=PIECE)
                        done, size = [], 0
                conv = name
                steps[step]((role, text), out)
                n_turns += step == 1
            yield pd.DataFrame(done, columns=PIECE)
        if conv is not None:
            yield pd.DataFrame([finished(False)], columns=PIECE)

    return materialize(spark, rows.mapInPandas(
        render, "conv string, part long, piece long, whole boolean, n_turns long, text string, spans array<array<long>>"), "formatted")


def parsed_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of conversations in ``CHAT_FORMAT``."""
    for turn in text.split("<|im_start|>")[1:]:
        role, content = turn.split("\n", 1)
        yield many_lines(role), unescape(content.removesuffix("<|im_end|>\n"))


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """Read conversations in ``CHAT_FORMAT`` back and digest their turns and the parts to learn.

    Rows of a conversation that has several are read one after the other by
    one task, as a digest needs them in order; only one is held at a time.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, sums, turns, learned = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def finished() -> list:
            return [conv, sums[0], turns.hexdigest(), sums[1], learned.hexdigest(), sums[2]]

        for rows in batches:
            done = []
            for name, n_turns, text, spans in rows.itertuples(index=False):
                if name != conv:
                    if conv is not None:
                        done.append(finished())
                    conv, sums, turns, learned = name, [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for role, content in parsed_turns(text):
                    turns.update(f"{role}\n{content}\n".encode())
                parts = [unescape(text[start:end]) for start, end in spans]
                learned.update("".join(parts).encode())
                sums = [sums[0] + n_turns, sums[1] + sum(map(len, parts)), sums[2] + len(text)]
            yield pd.DataFrame(done, columns=DIGESTS)
        if conv is not None:
            yield pd.DataFrame([finished()], columns=DIGESTS)

    fields = ["conv", "n_turns", "text", "spans"]
    broken = formatted.where("not whole").repartition("conv").sortWithinPartitions("conv", "part", "piece")
    digests = [rows.select(*fields).mapInPandas(
        read, "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
        for rows in (formatted.where("whole"), broken)]
    return digests[0].unionByName(digests[1]).select(
        F.when(F.col("conv") != "", F.col("conv").cast("long")).alias("conv_id"), *DIGESTS[1:])


def conversation_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format conversations and state, from what was written, what each of them holds."""
    return summarize_formatted(format_conversations(spark, conversations))
