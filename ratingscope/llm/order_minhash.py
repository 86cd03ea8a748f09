"""Document fingerprints that follow edit distance: order min-hash.

A text is seen as its k-letter substrings, each numbered by occurrence. For
every hash function the few with the least hash are selected, put back into
text order and hashed together, so a position of the signature agrees only if
two texts hold the same substrings in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = 12
PICKED = 2
HASHES = 64
_ODD = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLD = np.uint64(32)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _FOLD)) * _ODD[-1]
    values = (values ^ (values >> np.uint64(29))) * _ODD[-2]
    return values ^ (values >> _FOLD)


def numbered_substrings(text: str, letters: int) -> np.ndarray:
    """A hash of every substring of ``letters`` code points with its occurrence number, in text order.

    A shorter text, also an empty one, is filled up with zeros to one substring.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if len(codes) < letters:
        codes = np.concatenate([codes + np.uint64(1), np.zeros(letters - len(codes), dtype=np.uint64)])
    hashed, span = codes * _ODD[0], 1
    wanted = hashed
    while span * 2 <= letters:
        wanted = hashed = hashed[:-span] * _ODD[span] + hashed[span:]
        span *= 2
    if span < letters:  # two overlapping spans cover the rest
        wanted = hashed[:len(codes) - letters + 1] * _ODD[-3] + hashed[letters - span:]
    wanted = _mix(wanted)
    order = np.argsort(wanted, kind="stable")
    ranked = wanted[order]
    repeated = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(repeated):
        place = np.arange(len(ranked))
        first = place.copy()
        first[repeated] = 0
        number = place - np.maximum.accumulate(first)
        wanted = wanted.copy()
        wanted[order[repeated]] = _mix(ranked[repeated] + number[repeated].astype(np.uint64) * _ODD[-4])
    return wanted


def signature(text: str | None, letters: int = LETTERS, picked: int = PICKED, hashes: int = HASHES) -> np.ndarray:
    """One 16-bit number per hash function; null counts as the empty text."""
    parts = numbered_substrings(text or "", letters)
    result = np.empty(hashes, dtype=np.uint16)
    block = max(1, (1 << 17) // len(parts))  # keeps the table of hashes small for long texts
    for at in range(0, hashes, block):
        factors = _ODD[at:min(at + block, hashes)]
        table = parts[None, :] * factors[:, None]
        rows = np.arange(len(factors))
        chosen = []
        for _ in range(min(picked, len(parts))):
            chosen.append(table.argmin(axis=1))
            table[rows, chosen[-1]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        tuples = np.zeros(len(factors), dtype=np.uint64)
        for places in np.sort(np.array(chosen), axis=0):
            tuples = _mix(tuples * _ODD[-5] + parts[places])
        result[at:at + len(factors)] = tuples >> np.uint64(48)
    return result


def fingerprint(text: str | Column) -> Column:
    """Hexadecimal fingerprint of a text column; equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: signature(text).tobytes().hex())

    return compute(text)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated share (0 to 1) of common substrings of two texts; null if a fingerprint is null.

    A position agrees only if all substrings picked for it do, so the share of
    agreeing positions is taken to the root of their number.
    """
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else float(np.mean(
            np.frombuffer(bytes.fromhex(x), np.uint16) == np.frombuffer(bytes.fromhex(y), np.uint16)) ** (1 / PICKED))
            for x, y in zip(a, b)], dtype="float64")

    return compare(left, right)
