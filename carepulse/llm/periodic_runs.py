"""Runs of words that repeat with a period, as left by stuck generators and broken page templates.

A run is a stretch of words that keeps its smallest period p over at least
``min_repeats`` periods, and that no neighbouring word extends. Short periods
are found by comparing the words with themselves at each lag. Longer ones are
found at doubling scales: the least hash among the phrases that start in a
window comes back one period later, so two equal minima in a row give a
period to try. Each try is extended word by word, so all runs are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carepulse.llm.words import encode_words, mix, slices, split_words, starts_of, text_rows

# Periods up to this are scanned lag by lag. It is a power of two, so that the scales above it join without a gap.
SHORT_PERIODS = 8
RUN = "struct<start: long, length: long, period: long>"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


def _window_best(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest value (``best``) of each full window of ``size``, in linear time."""
    n = len(values)
    blocks = np.pad(values, (0, -n % size), mode="edge").reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[: n - size + 1], ahead[size - 1: n])


def _minimizers(phrases: np.ndarray, size: int) -> np.ndarray:
    """Places whose value is the least in some full window of ``size`` values around them."""
    least = _window_best(phrases, size, np.minimum)
    zeros = np.zeros(size - 1, phrases.dtype)
    return np.flatnonzero(_window_best(np.r_[zeros, least, zeros], size, np.maximum) == phrases)


def _same_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at: at + step][: n - at] != b[at: at + step][: n - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def find_runs(codes: np.ndarray, longest: int, min_repeats: int = 4, min_length: int = 6) -> np.ndarray:
    """Start, length and period of each run in ``codes``, by start and period; no period exceeds ``longest / min_repeats``.

    ``min_repeats`` is at least 4: shorter runs need not hold a full window twice.
    """
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, end: int, period: int) -> None:
        # A stretch that also has a longer period, a multiple of its own, comes up again with it.
        if end - start >= max(min_length, min_repeats * period):
            found[start, end] = min(period, found.get((start, end), period))

    for lag in range(1, min(SHORT_PERIODS, longest // min_repeats) + 1):
        starts, ends = _stretches(codes[lag:] == codes[:-lag])
        long = ends - starts >= max(min_length, min_repeats * lag) - lag
        for start, end in zip(starts[long].tolist(), ends[long].tolist(), strict=True):
            keep(start, end + lag, lag)

    # At each scale the periods lie above half and up to the whole of the phrase's size. A phrase at least as long as
    # the period occurs once in a period, and a run of four or more holds a full window of phrases twice.
    size, phrases = 1, mix(codes.astype(np.uint64) + np.uint64(1))
    while size // 2 < longest // min_repeats:
        if size > SHORT_PERIODS and len(phrases) >= size // 2:
            places = _minimizers(phrases, size // 2)
            places = places[np.argsort(phrases[places], kind="stable")]
            gaps = np.diff(places)
            seeds = np.flatnonzero((phrases[places[1:]] == phrases[places[:-1]]) & (gaps <= size) & (gaps > SHORT_PERIODS))
            done: dict[int, int] = {}
            for lag, at in sorted(zip(gaps[seeds].tolist(), places[seeds].tolist(), strict=True)):
                if at < done.get(lag, 0):
                    continue
                start = at - _same_ahead(codes[:at][::-1], codes[: at + lag][::-1])
                end = at + lag + _same_ahead(codes[at:], codes[at + lag:])
                keep(start, end, lag)
                done[lag] = end - lag
        if len(phrases) <= size:
            break
        phrases = mix(phrases[:-size] * np.uint64(0x9E3779B97F4A7C15) + phrases[size:])
        size *= 2
    return np.array(sorted((s, e - s, p) for (s, e), p in found.items()), np.int64).reshape(-1, 3)


def _batch_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words, where those of each text start, and the runs: start in the text, length, period and text."""
    rows, words = split_words(texts, lower=False)
    codes, _ = encode_words(words)
    starts = starts_of(rows, len(texts))
    # A code of its own after each text keeps runs from crossing texts.
    places = np.arange(len(codes)) + rows
    joined = np.zeros(len(codes) + len(texts), np.int64)
    joined[places] = codes
    joined[starts[1:] + np.arange(len(texts))] = len(codes) + np.arange(len(texts))
    runs = find_runs(joined, int(np.diff(starts).max(initial=0)))
    of = np.searchsorted(starts[1:] + np.arange(len(texts)), runs[:, 0])
    return words, starts, np.c_[runs[:, 0] - starts[of] - of, runs[:, 1:], of]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` and ``collapsed``, its words with each run cut to one period.

    ``runs`` lists start (word number), length and period, by start and period.
    The words kept are joined by single spaces. A null text counts as empty and
    gives no runs and an empty text. Rows of equal or missing ids are treated
    each on their own, and an empty table gives no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            words, starts, runs = _batch_runs(batch.column("text"))
            start, length, period, of = runs.T
            # Each run drops what follows its first period: count the runs that open and close at each word.
            open_runs = np.zeros(len(words) + 1, np.int64)
            np.add.at(open_runs, starts[of] + start + period, 1)
            np.add.at(open_runs, starts[of] + start + length, -1)
            kept = np.cumsum(open_runs)[:-1] == 0
            offsets = pa.array(np.r_[0, np.cumsum(kept)][starts], pa.int32())
            texts = pa.ListArray.from_arrays(offsets, words.filter(pa.array(kept)))
            spans = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(starts_of(of, n), pa.int32()), spans),
                 pc.binary_join(texts, " ")], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return text_rows(docs, id_col, text_col).mapInArrow(
        collapse, f"id {kind}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)
