"""Ordinal quality grades from hashed text features.

A cumulative-link model: P(grade > k) = logistic(w.x - t_k), with one weight
vector for all grades and ordered thresholds t_0 < t_1 < ... Each rated text
becomes one yes-or-no row for each threshold, which makes the fit a logistic
regression with shared weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import encode_words, hash_words, slices, split_words, starts_of, text_rows

# Few buckets: words share weights, so the fit rests on what many texts have in common, not on rare words.
BUCKETS = 1 << 10
_LOWER, _UPPER, _DIGIT = re.compile(r"[^\W\d_A-ZÀ-Þ]+"), re.compile(r"[A-ZÀ-Þ]+"), re.compile(r"\d+")


def shape(word: str) -> str:
    """Case and punctuation of a word with its letters and digits folded, such as ``Aa.`` or ``a###``."""
    return _DIGIT.sub("0", _UPPER.sub("A", _LOWER.sub("a", word)))[:12]


def token_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and feature numbers of every word, three for each: the word, its shape, its relation to the last one."""
    rows, words = split_words(texts, lower=False)
    if not len(rows):
        return rows, np.zeros((0, 3), np.int64)
    codes, distinct = encode_words(words)
    of_word = (hash_words(distinct) % np.uint64(BUCKETS - 2) + np.uint64(2)).astype(np.int64)
    shapes = hash_words(pa.array(["\0" + shape(w) for w in distinct.to_pylist()]))
    of_shape = (shapes % np.uint64(BUCKETS - 2) + np.uint64(2)).astype(np.int64)
    again = np.r_[False, (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])]
    return rows, np.stack([of_word[codes], of_shape[codes], again.astype(np.int64)], 1)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, buckets = token_buckets(batch.column("text"))
        starts = starts_of(rows, batch.num_rows)
        index, value = [], []
        for a, b in zip(starts, starts[1:], strict=False):
            own, n = np.unique(buckets[a:b], return_counts=True)
            index.append(own.astype(np.int32))
            value.append(n / max(b - a, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"), pa.array(index, pa.list_(pa.int32())), pa.array(value, pa.list_(pa.float64()))],
            ["grade", "index", "value"])


@dataclass
class GradeModel:
    """Weights of the hashed features and the ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, level: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (row) and threshold (column)."""
        return 1 / (1 + np.exp(-np.clip(level[:, None] - self.thresholds, -50, 50)))

    def levels(self, texts: pa.Array) -> np.ndarray:
        """w.x of each text."""
        rows, buckets = token_buckets(texts)
        n = np.bincount(rows, minlength=len(texts))
        return np.bincount(rows, self.weights[buckets].sum(1), len(texts)) / np.maximum(n, 1)


def fit_grades(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               max_rated: int = 20_000, reg: float = 1e-5) -> GradeModel | None:
    """Fit on at most ``max_rated`` rated texts, taken in the order of a hash of their ids.

    ``grades`` has the id and ``grade``, whole numbers from 0; rows with a
    null in either are left out. With fewer than two grades there is no model.
    """
    sample = stored(
        grades.select(grades[id_col].alias("id"), grades["grade"].cast("int").alias("grade")).dropna()
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rated), "grade-sample")
    rated = stored(text_rows(docs, id_col, text_col).join(F.broadcast(sample), "id").select("grade", "text").mapInArrow(
        _vectors, "grade int, index array<int>, value array<double>"), "grade-features")
    found = sorted(r["grade"] for r in rated.select("grade").distinct().collect())
    if len(found) < 2:
        return None
    top = found[-1]

    @F.udf(VectorUDT())
    def spread(k, index, value):
        return SparseVector(BUCKETS + top, [*index, BUCKETS + k], [*value, 1.0])

    rows = rated.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(top - 1)))).select(
        spread("k", "index", "value").alias("x"), (F.col("grade") > F.col("k")).cast("double").alias("y"))
    fit = LogisticRegression(
        featuresCol="x", labelCol="y", fitIntercept=False, standardization=False, regParam=reg, maxIter=100).fit(rows)
    w = fit.coefficients.toArray()
    return GradeModel(w[:BUCKETS], np.maximum.accumulate(-w[BUCKETS:]))


def grade_documents(docs: DataFrame, model: GradeModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``expected_grade`` and ``above``, P(grade > k) for each k.

    A null text counts as empty; a text without words sits at level 0.
    Without a model both columns are null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = text_rows(docs, id_col, text_col)
    if model is None:
        return rows.select(F.col("id").alias(id_col), F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("above"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            above = model.above(model.levels(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(above.sum(1)), pa.array(list(above), pa.list_(pa.float64()))],
                ["id", "expected_grade", "above"])

    return rows.mapInArrow(grade, f"id {kind}, expected_grade double, above array<double>").withColumnRenamed("id", id_col)


def select_documents(docs: DataFrame, model: GradeModel | None, least_grade: int = 1, chance: float = 0.5,
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text reaches ``least_grade`` with at least the given chance; without a model, all."""
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        levels = model.levels(pa.array(texts.fillna(""), pa.string()))
        return pd.Series(model.above(levels)[:, least_grade - 1] >= chance)

    return docs.where(good(docs[text_col]))
