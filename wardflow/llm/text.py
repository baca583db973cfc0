"""Words of a text, their hashes, and small helpers shared by the text jobs.

Python workers get texts as bytes.  ``bytes.split()`` cuts at exactly the six
ASCII white-space characters and ``bytes.lower()`` changes only A-Z, whatever
the language of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table is broadcast while it holds at most this many bytes.
BROADCAST_BYTES = 32 << 20


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def in_slices(batches: Iterator[pd.DataFrame], n_rows: int = 512) -> Iterator[pd.DataFrame]:
    """The rows of all batches, few at a time, so that results of long texts don't pile up in a worker."""
    for rows in batches:
        for at in range(0, len(rows), n_rows):
            yield rows.iloc[at:at + n_rows].reset_index(drop=True)


class WordHashes(dict):
    """A bounded cache of 64-bit word hashes."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Hint a broadcast of ``df`` only if its rows hold at most 32 MB.

    ``row_bytes`` states a row's size.  A larger table is returned unhinted
    and joined with a shuffle.  Pass a written table: the check reads it.
    """
    size = row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes)
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_BYTES else df


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in the written table ``dropped``.

    Rows without a key always stay.
    """
    return docs.join(broadcast_if_small(dropped.select(key)), key, "left_anti")


def turn_order(text: str = "text", role: str = "role") -> list[Column]:
    """The order of a conversation's turns: by ``turn``, null first, then by role, the text's beginning and its hash."""
    return [F.col("turn").asc_nulls_first(), F.coalesce(role, F.lit("")),
            F.coalesce(F.left(text, F.lit(64)), F.lit("")), F.xxhash64(F.coalesce(text, F.lit("")))]
