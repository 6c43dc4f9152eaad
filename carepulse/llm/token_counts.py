"""Token counts of whole texts, kept in a cache that later runs add to.

The cache is a table of content digests and counts, one folder for each
version of a tokenizer: its file and the library that reads it. A run looks
up the digests of its texts, encodes each missing text once however many rows
hold it, and appends the new counts. Texts of known content are never encoded
again, in this table or any other that uses the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import slices, text_rows

CACHE_SCHEMA = "content binary, n_tokens long"
# Stands for a space inside the tokenizer, so texts that differ only in it have the same tokens.
SPACE_MARK = "▁"


def content_digest(text: Column) -> Column:
    """Digest of a text as the tokenizer sees it."""
    return F.unhex(F.sha2(F.translate(text, SPACE_MARK, " ").cast("binary"), 256))


def tokenizer_version(model: bytes) -> str:
    return hashlib.sha256(model + sentencepiece.__version__.encode()).hexdigest()


@lru_cache(maxsize=1)
def processor_of(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """One tokenizer for each worker process."""
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode_counts(texts: DataFrame, model: bytes) -> DataFrame:
    """Token counts of ``texts`` (``content``, ``text``); rows of equal content in one batch are encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = processor_of(model).encode
        for batch in slices(batches):
            contents = batch.column("content")
            first = pc.index_in(pc.unique(contents), value_set=contents)
            ids = encode(batch.column("text").take(first).to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [contents.take(first), pa.array(list(map(len, ids)), pa.int64())], ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(count, CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, model_file: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``model_file`` is a sentencepiece model that leaves characters as they
    are; it is read once, by the caller's process. Counts include no begin,
    end or other added tokens. ``cache_dir`` is a lasting folder that every
    executor can reach; it is made when missing. A null text counts as empty
    and has no tokens. Rows with equal or missing ids are counted each on
    their own, and an empty table gives no rows.

    Runs may share a cache at the same time: both may add one content, with
    equal counts, and readers take either. A write that is cut off leaves
    whole files or none.
    """
    spark = docs.sparkSession
    model = Path(model_file).read_bytes()
    path = f"{cache_dir.rstrip('/')}/{tokenizer_version(model)}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(path)
    cache = lambda: spark.read.schema(CACHE_SCHEMA).parquet(path).dropDuplicates(["content"])

    rows = text_rows(docs, id_col, text_col).withColumn("content", content_digest(F.col("text")))
    keys = stored(rows.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes")), "text_digests")
    # One row stands for all that hold a missing content. It is found by its id too, so that copies of one text
    # spread over the tasks of the join.
    missing = keys.join(cache(), "content", "left_anti").groupBy("content").agg(F.min("id").alias("of"))
    missing = stored(missing, "missing_counts").withColumnRenamed("content", "wanted")
    texts = rows.join(missing, (F.col("content") == F.col("wanted")) & F.col("id").eqNullSafe(F.col("of")), "left_semi")
    encode_counts(texts, model).write.mode("append").parquet(path)
    return keys.join(cache(), "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
