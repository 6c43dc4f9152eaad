"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept and returns the same
columns; the last one returns token ids. Between stages the documents are
written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import decontamination, jaccard_join, personal_data, quality, tokenization
from carepulse.llm.reports import graded_labels, read
from carepulse.llm.storage import stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than not, by a model of the graded labels."""
    model = quality.fit_grades(read(spark, sf_dir, "documents"), graded_labels(read(spark, sf_dir, "labels")))
    return quality.select_documents(docs, model)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored number for each row, since ids can be missing or repeated, and that column's name."""
    taken = {name.lower() for name in docs.columns}
    row = "row"
    while row in taken:
        row += "_"
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their five-word shingles: the one with the least id.

    Rows without an id come after all others, and rows of one id count as documents of their own.
    """
    rows, row = numbered(docs)
    groups = jaccard_join.similar_components(
        rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row).alias("key"), "text"), "key")
    copies = groups.where("component_id < key").select(f"key.{row}")
    return rows.join(stored(copies, "copies"), row, "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows, row = numbered(docs)
    leaks = decontamination.find_leaks(rows, read(spark, sf_dir, "benchmark"), row).select(row).distinct()
    return rows.join(stored(leaks, "leaks"), row, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit numbers, their count, and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = tokenization.encode_documents(docs, path, kept_words=20_000)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", drop_junk),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
