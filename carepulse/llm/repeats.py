"""Remove long passages that occur earlier in the corpus.

Suffixes are compared by way of a sample of positions (a cover): whatever two
equal strings of 100 bytes are, some equal shift leads from both to sampled
positions. The cover is chosen by content (a string synchronizing set), which
needs fewer positions than one chosen by place.

1. Name the sampled tuples, and sort by name.
2. Strings that lead to a sampled position form a run. Equal runs are settled
   at once: all but the first are repeats.
3. Where runs of one name differ, their strings are merged one by one: sorted
   by content, each is compared with the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.buckets import bucket_counts, bucket_of, partial_counts
from carepulse.llm.storage import stored
from carepulse.llm.words import Substrings, mix, slices, text_rows

TUPLE = 32
_PLACE_BITS = np.uint64(28)


def runs(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes that share a sampled position.

    ``data`` holds texts of the given sizes end to end. Returns each run's
    first start, its number of strings, the name of the sampled tuple and a
    hash of all bytes that the run touches. The sampled position of a string
    is where its tuple of 32 bytes with the least hash starts, so equal
    strings are sampled at equal shifts.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    sub = Substrings(data)
    names = sub.hashes(slice(None, len(data) - TUPLE + 1), slice(TUPLE, None))
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = (names & ~mask) | (np.arange(len(names), dtype=np.uint64) & mask)
    width, reach = length - TUPLE + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach:])
    text_end = np.repeat(np.cumsum(sizes), sizes)[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= text_end)
    if not len(inside):
        return none, none, none, none
    place = least[inside] & mask
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(inside) != 1)])
    start, count = inside[first], np.diff(np.r_[first, len(inside)])
    at = start + ((place[first] - start.astype(np.uint64)) & mask).astype(np.int64)
    touched = sub.hashes(start, start + count - 1 + length) + count.astype(np.uint64)
    return start, count, names[at].view(np.int64), touched.view(np.int64)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end, with their sizes and starts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), sizes, np.cumsum(sizes) - sizes


def first_in(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks the first of each key by document and start."""
    order = np.lexsort((start, doc, key))
    sorted_key, out = key[order], np.zeros(len(key), bool)
    out[order[:1]] = True
    out[order[1:]] = sorted_key[1:] != sorted_key[:-1]
    return out


def ordered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``doc``, a long that orders texts by id, and the text of each ``doc`` once.

    Where ids are null or repeated, texts of one id follow each other by a
    hash, and equal rows count as one text.
    """
    n, ids = rows.agg(F.count("*"), F.countDistinct("id")).first()
    if n == ids:
        numbered = rows.select(F.col("id").cast("long").alias("doc"), "id", "text")
        return numbered, numbered.select("doc", "text")
    keyed = rows.withColumn("hash", F.xxhash64("text"))
    keys = stored(keyed.select("id", "hash").distinct().orderBy("id", "hash").withColumn("doc", F.monotonically_increasing_id()), "order")
    numbered = keyed.alias("k").join(keys.alias("o"), F.expr("k.id <=> o.id and k.hash = o.hash")).select("doc", "k.id", "text")
    return numbered, numbered.select("doc", "text").distinct()


def split_by_hits(rows: DataFrame, hits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts joined with their ``hits``, and texts that surely have none.

    A bucket table of fixed size tells most texts without hits apart before
    the join, so they are not moved. Those that it lets through have null hits.
    """
    spread = lambda batch: mix(batch.column("doc").to_numpy().view(np.uint64))
    marked = bucket_counts(hits.select("doc").mapInArrow(
        lambda batches: partial_counts(map(spread, batches)), "chunk int, counts binary")) > 0

    def part(want: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(marked[bucket_of(spread(batch))] == want))

        return rows.mapInArrow(keep, rows.schema)

    return part(True).join(hits, "doc", "left"), part(False)


def hits_by_text(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("hits"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``kept`` (bytes) and the removed ``spans`` (start, end).

    A byte of a text's UTF-8 form goes if a string of ``length`` bytes that
    covers it also starts earlier: in a text of smaller id, or earlier in the
    same text. Strings never cross texts. A null text counts as empty. Rows of
    equal id and text are cut alike, so a row given twice keeps its text.
    """
    rows, texts = ordered(text_rows(docs, id_col, text_col))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            data, sizes, starts = joined([t.encode() for t in batch.column("text").to_pylist()])
            start, n, name, touched = runs(data, sizes, length)
            row = np.searchsorted(starts + sizes, start, "right")
            doc, start = batch.column("doc").to_numpy()[row], start - starts[row]
            # Repeats within the batch are settled here, so no name meets in large numbers later.
            first = first_in(touched, doc, start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(first, name, touched + start * 7919)), pa.array(touched, mask=~first), pa.array(doc),
                 pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["name", "touched", "doc", "start", "n"])

    sampled = texts.mapInArrow(sample, "name long, touched long, doc long, start int, n int")
    same_name, same_run = Window.partitionBy("name"), Window.partitionBy("name", "touched").orderBy("doc", "start")
    settled = stored(
        sampled.repartition("name").withColumn("nth", F.row_number().over(same_run))
        .withColumn("differ", F.min("touched").over(same_name) != F.max("touched").over(same_name))
        .withColumn("repeat", F.col("touched").isNull() | (F.col("nth") > 1))
        .where("repeat or differ").select("doc", "start", "n", "repeat"), "runs")

    open_runs = hits_by_text(settled.where("not repeat"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20):
            data, sizes, starts = joined([t.encode() for t in batch.column("text").to_pylist()])
            hits = batch.column("hits")
            row = np.repeat(np.arange(batch.num_rows), hits.value_lengths().to_numpy(zero_copy_only=False))
            start, n = (hits.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
            where = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            row = np.repeat(row, n)
            at = where + starts[row]
            key, doc = Substrings(data).hashes(at, at + length).view(np.int64), batch.column("doc").to_numpy()[row]
            first = first_in(key, doc, where)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(first, key, key + where * 7919)), pa.array(~first), pa.array(doc), pa.array(where.astype(np.int32))],
                ["key", "repeat", "doc", "start"])

    by_content = Window.partitionBy("key").orderBy("repeat", "doc", "start")
    single = (split_by_hits(texts, open_runs)[0].where("hits is not null").select("doc", "text", "hits")
              .mapInArrow(strings, "key long, repeat boolean, doc long, start int")
              .withColumn("nth", F.row_number().over(by_content)).where("repeat or nth > 1")
              .select("doc", "start", F.lit(1).alias("n")))
    repeats = stored(hits_by_text(settled.where("repeat").select("doc", "start", "n").unionByName(single)), "repeats")

    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n, kept, spans = [], [], []
            hits = batch.column("hits")
            bounds = np.r_[0, np.cumsum(hits.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
            start, count = (hits.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
            for k, text in enumerate(batch.column("text").to_pylist()):
                data, own = text.encode(), slice(bounds[k], bounds[k + 1])
                n.append(len(data))
                parts, done, gone = [], 0, merged(start[own], start[own] + count[own] - 1 + length)
                for a, b in gone:
                    parts.append(data[done:a])
                    done = b
                kept.append(b"".join([*parts, data[done:]]))
                spans.append([{"start": a, "end": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["id", "n_bytes", "kept", "spans"])

    schema = f"id {kind}, n_bytes long, kept binary, spans array<struct<start:int,end:int>>"
    marked, rest = split_by_hits(rows, repeats)
    rest = rest.select("id", "text", F.lit(None).cast("array<struct<start:int,n:int>>").alias("hits"))
    return marked.select("id", "text", "hits").mapInArrow(cut, schema).unionByName(rest.mapInArrow(cut, schema)).withColumnRenamed("id", id_col)


def merged(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching spans put together."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return list(zip(start[first].tolist(), reach[np.r_[first[1:] - 1, len(start) - 1]].tolist(), strict=True))
