"""Keys: namespaced text keys, md5 surrogate ids and row fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrogate ids are a prefix digit followed by md5(key) mod 10^12.
KEY_MODULUS = 10**12
_SIGN_MASK = 0x7FFFFFFFFFFFFFFF
_NULL_TEXT = "\u0000"


def namespace_id(source: str, key: Column) -> Column:
    """``<source>-<key>``, the stay or person key shared by all sources."""
    return F.concat(F.lit(f"{source}-"), key.cast("string"))


def md5_mod(text: Column, modulus: int = KEY_MODULUS) -> Column:
    """md5 of the UTF-8 text, read as an unsigned 128-bit integer, mod ``modulus``.

    The 32 hex digits are folded four at a time (Horner's rule), so every
    intermediate value stays below ``modulus * 65536`` and fits a long.
    """
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(8):
        group = F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(65536) + group, F.lit(modulus))
    return acc


def surrogate_key(prefix: int, *parts: Column) -> Column:
    """Stable numeric id: digit ``prefix`` then md5(parts joined) mod 10^12.

    Parts are joined with no separator; a NULL part counts as empty text.
    The hash is not zero-padded, so ids differ in length.
    """
    text = F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.concat(F.lit(str(prefix)), md5_mod(text).cast("string")).cast("long")


def row_fingerprint(*cols: Column) -> Column:
    """Non-negative 64-bit hash of the columns as text, equal for equal rows.

    NULL becomes a sentinel character so that ``(a, NULL)`` and ``(NULL, a)``
    hash differently.
    """
    texts = [F.coalesce(c.cast("string"), F.lit(_NULL_TEXT)) for c in cols]
    return F.xxhash64(*texts).bitwiseAND(F.lit(_SIGN_MASK))


def shard_of(key: Column, n_shards: int) -> Column:
    """Stable shard number in ``0..n_shards-1`` from a key alone."""
    return F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int")
