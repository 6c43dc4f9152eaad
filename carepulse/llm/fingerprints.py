"""Threshold-scaled sketches: every shingle hash below a fixed fraction of the hash range.

The same fraction holds for every text, so sketches of parts merge into the
sketch of the whole, and containment can be estimated between a short text
and a very long one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.words import mix, slices, text_rows

SHINGLE_BYTES = 16
RANGE_BYTES = 256 << 20


def sketch(text: str, one_in: int) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's 16-byte shingles that lie in the lowest ``1/one_in``.

    A text shorter than a shingle is padded to one. If no hash lies low
    enough, the smallest stands for the text, so only an empty text has an
    empty sketch.
    """
    data = text.encode()
    if not data:
        return np.zeros(0, np.uint32)
    data = data.ljust(SHINGLE_BYTES, b"\0")
    n = len(data) - SHINGLE_BYTES + 1
    eights = np.empty(len(data) - 7, np.uint64)
    for k in range(8):
        part = np.frombuffer(data, "<u8", (len(data) - k) // 8, k)
        eights[k::8] = part
    h = (mix(eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[8: 8 + n]) >> np.uint64(32)).astype(np.uint32)
    low = h[h < np.uint32((1 << 32) // one_in)] if one_in > 1 else h
    return np.unique(low) if len(low) else h.min(keepdims=True)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles (Jaccard); two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def merge(a: np.ndarray, b: np.ndarray, one_in: int) -> np.ndarray:
    """The sketch of all shingles of two texts, from their sketches.

    A hash that only stood for its text goes once there is a low one; of two
    such, the smaller stays. Sketches merge in any order, with the same result.
    """
    both = np.union1d(a, b)
    low = both[: low_hashes(both, one_in)]
    return low if len(low) else both[:1]


def low_hashes(a: np.ndarray, one_in: int) -> int:
    """How many hashes of a sketch lie in the lowest ``1/one_in``; none if one merely stands for the text."""
    return int(np.searchsorted(a, (1 << 32) // one_in)) if one_in > 1 else len(a)


def containment(a: np.ndarray, b: np.ndarray, one_in: int) -> float | None:
    """Estimated share of ``a``'s shingles that ``b`` has too.

    An empty text is contained in every text. None if ``a`` is too short to
    have a low hash, since ``b`` may then have its shingles unseen.
    """
    if not len(a):
        return 1.0
    if not low_hashes(a, one_in):
        return None
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def written(a: np.ndarray) -> str:
    """A sketch as text: eight hexadecimal digits a hash."""
    return a.astype(">u4").tobytes().hex()


def with_next_text(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """``id, text`` with ``next_text``: the text of the next row by descending id; the first follows the last.

    Rows go to ranges of ids. The top row of a range is copied to the range
    above, where it follows the last row, so each range is worked on alone.
    There are enough ranges for each to hold about ``RANGE_BYTES`` of text.
    Ids are whole numbers.
    Null ids come last; rows of one id follow each other by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63))).alias("at"), "id", "text")
    highest, size = rows.agg(F.max("at"), F.sum(F.octet_length("text"))).first()
    if highest is None:
        return rows.select("id", "text", F.lit("").alias("next_text"))
    buckets = buckets or max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    cuts = rows.agg(F.percentile_approx("at", [k / buckets for k in range(1, buckets + 1)], 20 * buckets)).first()[0]
    top = np.unique(np.array(cuts, np.int64))
    top[-1] = highest

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.column("at").to_numpy()
            own = np.searchsorted(top, at)
            ends = np.flatnonzero(top[own] == at)
            take = np.r_[np.arange(len(at)), ends]
            to = np.r_[own, (own[ends] + 1) % len(top)].astype(np.int32)
            copy = np.r_[np.zeros(len(at), np.int32), np.ones(len(ends), np.int32)]
            out = batch.take(pa.array(take))
            yield pa.RecordBatch.from_arrays([pa.array(to), pa.array(copy), *out.columns], ["bucket", "copy", *out.schema.names])

    kind = docs.schema["id"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"bucket int, copy int, at long, id {kind}, text string")
    # Copies come after the bucket's own rows; among copies the top text is the one that follows.
    order = Window.partitionBy("bucket").orderBy("copy", F.desc("at"), F.desc("text"))
    return (placed.withColumn("next_text", F.lead("text").over(order)).where("copy = 0")
            .select("id", "text", F.coalesce("next_text", "text").alias("next_text")))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", one_in: int = 16) -> DataFrame:
    """Fingerprints of each text and of an edited version, with their likeness.

    The edit replaces the last half of the code points by as many from the
    start of the next text by descending id (all of it if it is shorter). One
    row per row of ``docs``; a null text counts as empty.
    """
    pairs = with_next_text(text_rows(docs, id_col, text_col))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, after in zip(batch.column("text").to_pylist(), batch.column("next_text").to_pylist(), strict=True):
                half = len(text) // 2
                edited = text[: len(text) - half] + after[:half]
                a, b, c = (sketch(t, one_in) for t in (text, edited, after))
                out.append((len(text), edited, written(a), written(b), likeness(a, b), likeness(a, c)))
            n, edited, a, b, x, y = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(edited), pa.array(a), pa.array(b), pa.array(x), pa.array(y)],
                ["id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema[id_col].dataType.simpleString()
    return pairs.mapInArrow(
        compare, f"id {kind}, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumnRenamed("id", id_col)
