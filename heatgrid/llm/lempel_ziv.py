"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as LZ78 does: each phrase is the longest one seen before plus one
character. Texts that would compress well together share many phrases. The
fingerprint keeps the smallest phrase hash in each of ``BINS`` ranges, so the share
of equal bins estimates the overlap of two phrase sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
_BIN_BITS = BINS.bit_length() - 1
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=64)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for texts of up to ``2**bits`` characters."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)]).cumprod(
        dtype=np.uint64) for base in (_BASE, inverse))


def phrase_ends(codes: list[int]) -> list[int]:
    """End positions of the LZ78 phrases of a text; a last phrase that was seen before is left out."""
    known: dict[int, int] = {}
    find, ends = known.get, []
    node = 0
    for at, code in enumerate(codes):
        step = node | code
        node = find(step, 0)
        if not node:
            ends.append(at + 1)
            known[step] = len(ends) << 21
    return ends


def phrase_hashes(text: str) -> np.ndarray:
    """64-bit hashes of a text's distinct LZ78 phrases."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, dtype=np.uint64)
    ends = np.array(phrase_ends(codes.tolist()))
    starts = np.concatenate([[0], ends[:-1]])
    up, down = _powers(max(12, (len(codes) - 1).bit_length()))
    letters = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    letters ^= letters >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), (letters * down[:len(codes)]).cumsum(dtype=np.uint64)])
    h = (sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


def fingerprint(text: str | None) -> str:
    """Fingerprint of a text as hexadecimal digits, four for each bin; null counts as empty."""
    hashes = np.sort(phrase_hashes(text or ""))
    bins, first = np.unique(hashes >> np.uint64(64 - _BIN_BITS), return_index=True)
    marks = np.zeros(BINS, dtype=">u2")  # 0: no phrase in this bin
    marks[bins.astype(np.int64)] = hashes[first] % np.uint64(65535) + np.uint64(1)
    return marks.tobytes().hex()


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text``. Equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="object")

    return docs.withColumn(name, of(F.col(text)))


def likeness(a: str, b: str) -> float:
    """Estimated overlap of two phrase sets, from 0 to 1; two empty texts are alike."""
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u2") for s in (a, b))
    either = np.count_nonzero(x | y)
    return np.count_nonzero((x == y) & (x > 0)) / either if either else 1.0


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Column of the likeness of two fingerprint columns; null where one is null."""
    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return of(a, b)
