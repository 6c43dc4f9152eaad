"""Find benchmark items inside training texts.

The items are indexed by word with BM25 weights. Every passage of every text
is a query against that index. The largest weights of its terms within a
block of items bound what the block's items can score. Where that bound is
below the threshold, the block's part of every list is skipped (block-max
WAND); most passages read no list at all. Items above the threshold are then
compared word for word, question and answer apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import encode_words, slices, split_words, starts_of, text_rows

GRAM = 3
CELLS = 4_000_000
EDGES = ".,;:!?#$%&*|\"'()[]{}<>-_/…“”„«»"


def grams(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of three words; a shorter text is one run."""
    return {tuple(words[k: k + GRAM]) for k in range(max(1, len(words) - GRAM + 1))} if words else set()


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Row numbers and words in lower case, without punctuation at their ends; what is left empty goes."""
    rows, words = split_words(pc.utf8_lower(texts), lower=False)
    words = pc.utf8_trim(words, characters=EDGES)
    full = pc.greater(pc.binary_length(words), 0)
    return rows[full.to_numpy(zero_copy_only=False)], words.filter(full)


def stretches(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the ranges from ``start`` to ``end``, each after the number of its range."""
    n = end - start
    return np.repeat(np.arange(len(n)), n), np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


class ItemIndex:
    """BM25 weights of the items' words, each item's weights adding up to 1."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75, answer_share: float = 0.25):
        rows, words = plain_words(pa.array([text for _, text in items], pa.string()))
        codes, self.terms = encode_words(words)
        n, size = len(items), np.maximum(np.bincount(rows, minlength=len(items)), 1)
        pairs, tf = np.unique(rows * max(len(self.terms), 1) + codes, return_counts=True)
        item, term = np.divmod(pairs, max(len(self.terms), 1))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (k1 + 1) / (tf + k1 * (1 - b + b * size[item] / size.mean()))
        weight /= np.bincount(item, weight, n)[item]
        # Items of like length share a block: their weights are alike, which keeps the bounds close.
        place = np.empty(n, np.int64)
        self.at = np.argsort(size, kind="stable")
        place[self.at] = np.arange(n)
        self.width = math.isqrt(n - 1) + 1
        self.blocks = -(-n // self.width)
        # Lists run by term and then by place, so each block of a list is one stretch of it.
        order = np.lexsort((place[item], term))
        self.place, self.weight = place[item][order], weight[order]
        block = term[order] * self.blocks + self.place // self.width
        self.starts = np.searchsorted(block, np.arange(len(self.terms) * self.blocks + 1))
        self.bound = np.zeros(len(self.terms) * self.blocks, np.float32)
        np.maximum.at(self.bound, block, self.weight.astype(np.float32))
        self.bound = self.bound.reshape(-1, self.blocks)
        self.ids = [i for i, _ in items]
        self.longest = int(size.max())
        starts, flat = starts_of(rows, n), words.to_pylist()
        texts = [flat[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        self.parts = []
        for own in texts:
            cut = len(own) - max(GRAM, int(len(own) * answer_share))
            self.parts.append((grams(own[:cut]) if cut >= GRAM else grams(own), grams(own[max(cut, 0):])))

    def search(self, terms: np.ndarray, begin: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """Query and item number of every score of at least ``threshold``.

        ``terms`` holds the distinct terms of all queries, query after query, and ``begin`` where each one starts.
        """
        ends = np.r_[begin[1:], len(terms)]
        group = begin * self.blocks // CELLS
        cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
        for a, b in zip(cuts, cuts[1:], strict=False):
            bounds = np.add.reduceat(self.bound[terms[begin[a]: ends[b - 1]]], begin[a:b] - begin[a], axis=0)
            # Bounds are rounded to 32 bits, so they get a little room.
            query, block = np.nonzero(bounds >= threshold - 1e-4)
            step = max(1, CELLS // (16 * self.width))
            for k in range(0, len(query), step):
                yield from self._score(terms, begin, ends, query[k: k + step] + a, block[k: k + step], threshold)

    def _score(self, terms: np.ndarray, begin: np.ndarray, ends: np.ndarray, query: np.ndarray, block: np.ndarray,
               threshold: float) -> Iterator[tuple[int, int]]:
        """Exact scores of the items of one block for each query, from that block's stretch of the lists."""
        pair, where = stretches(begin[query], ends[query])
        lists = terms[where] * self.blocks + block[pair]
        entry, where = stretches(self.starts[lists], self.starts[lists + 1])
        cells = pair[entry] * self.width + self.place[where] % self.width
        scores = np.bincount(cells, self.weight[where], len(query) * self.width)
        for cell in np.flatnonzero(scores >= threshold).tolist():
            pair_number, offset = divmod(cell, self.width)
            yield int(query[pair_number]), int(self.at[block[pair_number] * self.width + offset])


def find_in_slice(texts: pa.Array, index: ItemIndex, threshold: float, overlap: float) -> list[tuple[int, int, float, float]]:
    """(row, item number, question overlap, answer overlap) of every item found in the texts."""
    rows, words = plain_words(texts)
    if not len(rows):
        return []
    starts = starts_of(rows, len(texts))
    term = pc.fill_null(pc.index_in(words, value_set=index.terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    stride = max(64, index.longest)
    # Passages are two strides long and start at every stride, so each item lies whole in one of them.
    cells = (np.diff(starts) + stride - 1) // stride + 1
    first = np.cumsum(cells) - cells
    at = np.flatnonzero(term >= 0)
    cell = first[rows[at]] + (at - starts[rows[at]]) // stride
    n = len(index.terms)
    pairs = np.unique(np.concatenate([cell, cell + 1]) * n + np.tile(term[at], 2))
    if not len(pairs):
        return []
    passage, terms = np.divmod(pairs, n)
    begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for query, item in index.search(terms, begin, threshold):
        number = passage[begin[query]]
        row = int(np.searchsorted(first, number, "right")) - 1
        a = starts[row] + (number - first[row] - 1) * stride
        own = grams(words[int(max(a, starts[row])): int(min(a + 2 * stride, starts[row + 1]))].to_pylist())
        question, answer = (len(x & own) / max(len(x), 1) for x in index.parts[item])
        if min(question, answer) >= overlap:
            best[row, item] = max(best.get((row, item), (0.0, 0.0)), (question, answer))
    return [(*key, *value) for key, value in sorted(best.items())]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.6, overlap: float = 0.5, max_items: int = 20_000) -> DataFrame:
    """One row for each text and benchmark item found in it: both ids and the shares of question and answer found.

    ``benchmark`` has ``item_id`` and ``text``. The last quarter of an item
    counts as its answer. Items without words match nothing; equal items are
    all reported. Null and empty texts hold no item, and rows that share an id
    are searched one by one, each with rows of its own. At most ``max_items`` items are indexed at once; a larger
    benchmark is searched part by part, with one pass over the texts for each.
    """
    own = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(r"text rlike '[^\\x20\\x09-\\x0D]'")
    parts = max(1, -(-own.count() // max_items))
    kind = docs.schema[id_col].dataType.simpleString()
    out = None
    for part in range(parts):
        items = [tuple(r) for r in own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()]
        found = _search(text_rows(docs, id_col, text_col), items, kind, threshold, overlap)
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("id", id_col)


def _search(rows: DataFrame, items: list[tuple[int, str]], kind: str, threshold: float, overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items) if items else None
        for batch in slices(batches) if index else ():
            found = find_in_slice(batch.column("text"), index, threshold, overlap)
            row, item, question, answer = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row, pa.int64())), pa.array([index.ids[i] for i in item], pa.int64()),
                 pa.array(question, pa.float64()), pa.array(answer, pa.float64())],
                ["id", "item_id", "question_overlap", "answer_overlap"])

    return rows.mapInArrow(search, f"id {kind}, item_id long, question_overlap double, answer_overlap double")
