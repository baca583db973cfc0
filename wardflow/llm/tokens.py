"""Token counts of whole texts, huge ones encoded in overlapping pieces."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.sources.tables import read_table

PIECE = 1 << 16
OVERLAP = 1 << 10
CACHED = 300_000
# White space as tokenizers see it; Python also counts four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
STABLE = re.compile(f"[^{SPACE}][{SPACE}]")


def spliced_count(ends: Callable[[str], list[int]], text: str, piece: int = PIECE, overlap: int = OVERLAP) -> int:
    """Number of tokens of ``text``, encoding about ``piece`` characters at a time.

    ``ends`` gives the end offset of each token of a string.  Two pieces that
    overlap are joined where both end a token, the last character is not white
    space and the next one is.  Byte-level pre-tokenizers always cut there,
    whatever stands before or after, so the joined tokens are those of the
    whole text.  Without such a place the overlap is doubled; when it has
    grown to the whole piece, the piece itself is.
    """
    total, start, stop = 0, 0, piece
    left = ends(text[:stop])
    while stop < len(text):
        wide, found = overlap, None
        while found is None and wide < stop - start:
            base = stop - wide
            right = [base + e for e in ends(text[base:base + piece + wide])]
            shared = set(left).intersection(right)
            found = max((e for e in shared if base < e < stop and STABLE.match(text, e - 1)),
                        default=None)
            wide *= 2
        if found is None:
            stop = start + 2 * (stop - start)
            left = [start + e for e in ends(text[start:stop])]
            continue
        total += _upto(left, found)
        start, stop, left = found, base + piece + wide // 2, right[_upto(right, found):]
    return total + len(left)


def _upto(ends: list[int], place: int) -> int:
    """How many tokens stand before the token boundary at ``place``."""
    return len(ends) - ends[::-1].index(place)


class StretchCounts(dict):
    """Token counts of the stretches between stable boundaries, kept for those seen lately."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode = encode

    def total(self, text: str) -> int:
        stretches = STRETCH.findall(text)
        new = [s for s in set(stretches) if s not in self]
        if len(self) + len(new) > CACHED:
            self.clear()
            new = list(set(stretches))
        if new:
            self.update(zip(new, map(len, self.encode(new)), strict=True))
        return sum(map(self.__getitem__, stretches))


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Count the tokens of every text with the byte-level tokenizer described by ``tokenizer_json``.

    Texts of more than 65,536 characters are encoded in overlapping pieces.
    Shorter ones are cut at all stable boundaries, and each distinct stretch
    is encoded once as long as a worker remembers it.  Counts match an encoding of the whole text without added special tokens,
    truncation or padding.  Null and empty texts have no tokens.  Rows may
    repeat; other columns are ignored.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(shared.value)
        encoder.no_truncation()
        encoder.no_padding()

        def ends(text: str) -> list[int]:
            return [end for _, end in encoder.encode(text, add_special_tokens=False).offsets]

        stretches = StretchCounts(lambda new: encoder.encode_batch_fast(new, add_special_tokens=False))
        for rows in batches:
            counts = [stretches.total(t) if len(t) <= PIECE else spliced_count(ends, t) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"], "n_tokens": counts})

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(
        scan, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary; the limit is 512 tokens.

    ``tokenizers`` is the folder of vocabulary files (default: ``TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), file.read(), 512)
