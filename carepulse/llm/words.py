"""Words and word shingles of Arrow text columns.

A word is a maximal run of characters other than space and the control
characters tab to carriage return; the letters A-Z count as a-z. The helpers
work on whole Arrow batches, so the per-word work stays in compiled code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
# Rows of whole texts that Spark hands to Python at once; its default of 10,000 can take hundreds of megabytes.
BATCH_ROWS = 1000
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
     0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def text_rows(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """``id`` and ``text`` (null reads as empty), plus ``more``; other columns cannot clash.

    Sets the session's Arrow batches to a size that suits long texts.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.select(
        docs[id_col].alias("id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of ``text`` (one longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """The row number of each word, and the words, in text order."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    return rows[full.to_numpy(zero_copy_only=False)], flat.filter(full)


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of the words and the distinct words that they number."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def starts_of(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` rows starts in the sorted row numbers; one more for the end."""
    return np.searchsorted(rows, np.arange(n + 1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    power = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64)
    return power(_BASE), power(pow(_BASE, -1, 1 << 64))


class Substrings:
    """Hashes of any substrings of a byte string from running sums."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data))
        value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(value[data] * powers[: len(data)], out=self.sums[1:], dtype=np.uint64)

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[: len(self.sums)][start])


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    cuts = np.frombuffer(offsets, np.int32)[words.offset: words.offset + len(words) + 1].astype(np.int64)
    return Substrings(np.frombuffer(data, np.uint8)[cuts[0]: cuts[-1]]).hashes(cuts[:-1] - cuts[0], cuts[1:] - cuts[0])


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and 64-bit hash of every ``size``-word shingle, repeats included.

    A text of fewer words gives its whole word sequence as one shingle, and a
    text without words gives none.
    """
    rows, words = split_words(texts)
    if not len(rows):
        return rows, np.zeros(0, np.uint64)
    of_word = hash_words(words)
    n = len(rows)
    h = np.zeros(n, np.uint64)
    whole = np.ones(n, bool)
    for k in range(size):
        same = np.zeros(n, bool)
        same[: max(n - k, 0)] = rows[k:] == rows[: n - k]
        part = np.zeros(n, np.uint64)
        part[: max(n - k, 0)] = of_word[k:] * _FACTORS[k % 8] + np.uint64(k)
        h += np.where(same, part, np.uint64(0))
        whole &= same
    first = np.r_[True, rows[1:] != rows[:-1]]
    bounds = np.r_[np.flatnonzero(first), n]
    short = np.zeros(n, bool)
    short[bounds[:-1]] = np.diff(bounds) < size
    keep = whole | short
    return rows[keep], mix(h[keep])
