"""Exact similarity join on word shingles by T-occurrence search.

Texts with equal shingle sets form one class. A set is indexed under its
rarest shingles only: two sets that are similar enough always share one of
them. Classes that share such a shingle form a block, and within a block an
inverted index finds, for each set, the others that share enough shingles:
short lists are merged, long ones only probed for the candidates (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.buckets import bucket_counts, bucket_of, partial_counts
from carepulse.llm.components import components
from carepulse.llm.storage import stored
from carepulse.llm.words import shingle_hashes, slices, starts_of, text_rows


def shingle_sets(batch: pa.RecordBatch, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct shingle hashes of each text, and a hash of each whole set."""
    rows, hashes = shingle_hashes(batch.column("text"), size)
    starts = starts_of(rows, batch.num_rows)
    sets = [np.unique(hashes[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
    return sets, np.fromiter((xxhash.xxh3_64_intdigest(s) for s in sets), np.uint64, len(sets)).view(np.int64)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each key in sorted batches; the key is the first ``keys`` columns, all of them longs."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy() for k in range(keys)])
        cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1
        if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys)):
            yield pa.Table.from_batches(rest)
            rest = []
        for a, b in zip([0, *cuts.tolist()], cuts.tolist(), strict=False):
            yield pa.Table.from_batches([*rest, batch.slice(a, b - a)])
            rest = []
        rest.append(batch.slice(cuts[-1] if len(cuts) else 0))
    if rest:
        yield pa.Table.from_batches(rest)


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each class of their lowest bits, four to eight a class on average.

    Two sets share at most the sum of the lesser counts.
    """
    classes = 1 << max(5, (len(shingles) // 4).bit_length() - 1)
    return np.bincount((shingles & np.uint64(classes - 1)).astype(np.int64), minlength=classes).astype(np.uint32)


def edge_rows(group: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    """Links between rows of a group as pairs of nodes."""
    nodes = group["node"].to_numpy()
    pairs = nodes[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def folded(profile: np.ndarray, classes: int) -> np.ndarray:
    """A profile of fewer classes."""
    while len(profile) > classes:
        profile = profile.reshape(2, -1).sum(0)
    return profile


def possible_links(profiles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that tie together all sets of a block that could link, judged by their profiles."""
    least = min(map(len, profiles))
    counts = np.stack([folded(p, least) for p in profiles]).astype(np.int32)
    sizes, root, links = counts.sum(1), np.arange(len(counts)), []
    for k in range(len(counts)):
        rest = np.flatnonzero(root[k + 1:] != root[k]) + k + 1
        most = np.minimum(counts[k], counts[rest]).sum(1)
        for other in rest[most * 100 >= percent * (sizes[k] + sizes[rest] - most)].tolist():
            if root[other] != root[k]:
                links.append((k, other))
                root[root == root[other]] = root[k]
    return links


def needed(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` with any set it links to."""
    return -(-n * percent // 100)


def link_block(sets: list[np.ndarray], percent: int, ours: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets that join parts of the block not yet joined; ``ours`` limits them to pairs with one such set.

    Lists of the shingles that the most sets have are long. A set that shares
    T shingles shares at least T - L of those outside the L longest lists.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    lists, starts = owner[order], np.searchsorted(code[order], np.arange(len(shingle) + 1))
    length = np.diff(starts)
    root, links = np.arange(len(sets)), []
    cuts = np.r_[0, np.cumsum(sizes)]
    for q in range(len(sets)):
        own = code[cuts[q]: cuts[q + 1]]
        own = own[np.argsort(length[own], kind="stable")]
        least = needed(len(own), percent)
        long = min(int(least / (0.01 * np.log2(max(length[own[-1]], 2)) + 1)), least - 1)
        short, probed = own[: len(own) - long], own[len(own) - long:]
        merged, times = np.unique(np.concatenate([lists[starts[s]: starts[s + 1]] for s in short]), return_counts=True)
        found = (times >= least - long) & (root[merged] != root[q])
        if ours is not None:
            found &= ours[merged] != ours[q]
        merged, times = merged[found], times[found]
        for s in probed if len(merged) else ():
            one = lists[starts[s]: starts[s + 1]]
            times = times + (one[np.minimum(np.searchsorted(one, merged), len(one) - 1)] == merged)
        for other in merged[times * 100 >= percent * (len(own) + sizes[merged] - times)].tolist():
            if root[other] != root[q]:
                links.append((q, other))
                root[root == root[other]] = root[q]
    return links


def several(members: DataFrame, key: str) -> DataFrame:
    """Members of the keys that have more than one, with their number ``m``."""
    return members.drop("m").join(members.groupBy(key).agg(F.count("*").alias("m")).where("m > 1"), key)


def needed_lists(members: DataFrame) -> DataFrame:
    """``members`` (list, node, m) without lists that another one covers.

    Near copies share many rare shingles, so their lists are much alike. A
    list adds nothing if one other list is the longest of all its members.
    """
    members = stored(members, "lists")
    longest = members.groupBy("node").agg(F.max(F.struct("m", "list"))["list"].alias("home"))
    needless = (members.join(longest, "node").groupBy("list").agg(F.min("home").alias("a"), F.max("home").alias("b"))
                .where("a = b and a <> list").select("list"))
    return members.join(needless, "list", "left_anti")


def in_parts(members: DataFrame, block: int) -> DataFrame:
    """Rows sorted by ``list, i, j``: lists longer than ``block`` are cut into parts, and each two parts meet once."""
    parts = F.ceil(F.col("m") / block).cast("int")
    return (members.withColumn("own", F.pmod(F.xxhash64("node", F.lit(1)), parts))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), (parts - 1).cast("long"))))
            .select("list", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", *[c for c in members.columns if c != "list"])
            .repartition("list", "i", "j").sortWithinPartitions("list", "i", "j"))


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                       percent: int = 80, block: int = 1024) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the least id it is linked with.

    Two texts are linked when their shingles' Jaccard similarity is at least
    ``percent`` / 100; links chain. Texts without words are linked with
    nothing. Repeated ids and null ids are kept; a null id never names a
    component that has another id. Blocks larger than ``block`` are compared
    part by part.
    """
    rows = text_rows(docs, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, nodes = shingle_sets(batch, size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes),
                 pa.array([profile(s).tobytes() for s in sets], pa.binary())], ["id", "n", "node", "profile"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from partial_counts(np.concatenate(shingle_sets(batch, size)[0]) for batch in slices(batches))

    each = stored(rows.mapInArrow(classes, f"id {kind}, n long, node long, profile binary"), "classes")
    counts = bucket_counts(rows.select("text").mapInArrow(frequencies, "chunk int, counts binary"))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, nodes = shingle_sets(batch, size)
            keys = []
            for s in sets:
                order = np.lexsort((s, counts[bucket_of(s)]))
                keys.append(s[order[: len(s) - needed(len(s), percent) + 1]] if len(s) else s)
            bands = np.log(np.maximum([len(s) for s in sets], 1)) // (np.log(100 / percent) * 1.001 + 1e-9)
            times = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(nodes, times)),
                 pa.array(np.repeat(bands.astype(np.int32), times))], ["shingle", "node", "band"])

    index = rows.select("text").mapInArrow(rarest, "shingle long, node long, band int").distinct()
    shared = stored(several(index, "shingle"), "shared-shingles")
    # Linked sets are of like size: they lie in one band or in neighbouring ones, and meet in the upper one's list.
    lists = needed_lists(several(shared.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
                                 .select(F.xxhash64("shingle", "band").alias("list"), "node"), "list"))
    profiles = each.select("node", "profile").dropDuplicates(["node"])

    def relate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            yield edge_rows(group, possible_links([np.frombuffer(p, np.uint32) for p in group["profile"].to_pylist()], percent))

    # Sets that could link form families; each whole set is then needed in its family only.
    families = components(in_parts(lists.join(profiles, "node"), block).mapInArrow(relate, "a long, b long"))
    families = families.union(families.select(F.col("root"), F.col("root")).distinct()).withColumnRenamed("root", "list")
    lists = stored(several(families, "list"), "families")
    wanted = bucket_counts(lists.select("node").distinct().mapInArrow(
        lambda batches: partial_counts(b.column("node").to_numpy() for b in batches), "chunk int, counts binary")) > 0

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, nodes = shingle_sets(batch, size)
            keep = np.flatnonzero(wanted[bucket_of(nodes)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[keep]), pa.array([sets[k].tobytes() for k in keep], pa.binary())], ["node", "shingles"])

    sets = rows.select("text").mapInArrow(whole_sets, "node long, shingles binary").dropDuplicates(["node"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            found = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            apart = group["i"][0] != group["j"][0]
            yield edge_rows(group, link_block(found, percent, group["own"].to_numpy() if apart else None))

    roots = components(in_parts(lists.join(sets, "node"), block).mapInArrow(search, "a long, b long"))
    rooted = each.join(roots, "node", "left").select("id", "n", F.coalesce("root", "node").alias("root"))
    names = rooted.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(names, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
