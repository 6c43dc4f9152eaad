"""Prefix tree of conversations: what they have in common from the first turn on, and what sharing it saves.

Each turn gets an id of fixed width: a digest of its role and text, and the
text's size, big-endian. A conversation's key is the ids of its turns in
order, so equal beginnings are equal prefixes. The sorted keys are dealt in
slices of bounded size, and each slice builds an adaptive radix tree: nodes
hold their children in a layout that grows with their number, and a chain of
single children is one compressed path. Only depths at the end of a turn
count as nodes of the result.

Neighbouring slices share at most the nodes on the way to their border keys.
These few are added up across slices; all others are complete at once. So one
very common beginning, or one conversation given very often, is spread over
many tasks.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

DIGEST_BYTES, SIZE_BYTES = 12, 4
WIDTH = DIGEST_BYTES + SIZE_BYTES
SLICE_BYTES = 8 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Children:
    """Child nodes by their next byte, in the smallest of three layouts that holds them."""

    __slots__ = ("keys", "nodes", "index")

    def __init__(self):
        # Up to 16: a list of bytes beside the nodes. Up to 48: the place of each byte's node. Beyond: a node a byte.
        self.keys, self.nodes, self.index = bytearray(), [], None

    def get(self, key: int) -> Node | None:
        if self.keys is not None:
            at = self.keys.find(key)
            return self.nodes[at] if at >= 0 else None
        if self.index is not None:
            at = self.index[key]
            return self.nodes[at - 1] if at else None
        return self.nodes[key]

    def put(self, key: int, node: Node) -> None:
        """Add or replace the child of ``key``."""
        if self.keys is not None:
            at = self.keys.find(key)
            if at >= 0:
                self.nodes[at] = node
                return
            if len(self.keys) < 16:
                self.keys.append(key)
                self.nodes.append(node)
                return
            self.index = bytearray(256)
            for at, old in enumerate(self.keys, 1):
                self.index[old] = at
            self.keys = None
        if self.index is not None:
            at = self.index[key]
            if at:
                self.nodes[at - 1] = node
                return
            if len(self.nodes) < 48:
                self.nodes.append(node)
                self.index[key] = len(self.nodes)
                return
            self.nodes = [self.nodes[at - 1] if at else None for at in self.index]
            self.index = None
        self.nodes[key] = node


class Node:
    """A compressed path, what ends after it, and what goes on."""

    __slots__ = ("path", "ends", "children")

    def __init__(self, path: bytes):
        self.path, self.ends, self.children = path, None, None


def _common(a: bytes, b: bytes) -> int:
    """How many leading bytes of two strings agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class RadixTree:
    """Adaptive radix tree of byte strings with the ids that end at each."""

    def __init__(self):
        self.root = Node(b"")

    def add(self, key: bytes, member: int) -> Node:
        """Add a member and return the node that it ends at."""
        node, at, above, by = self.root, 0, None, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                # Cut the path where the key leaves it or ends.
                cut = _common(path, key[at: at + len(path)])
                upper = Node(path[:cut])
                upper.children = Children()
                upper.children.put(path[cut], node)
                node.path = path[cut + 1:]
                above.children.put(by, upper)
                node, path = upper, upper.path
            at += len(path)
            if at == len(key):
                if node.ends is None:
                    node.ends = array("q")
                node.ends.append(member)
                return node
            if node.children is None:
                node.children = Children()
            above, by = node, key[at]
            node, at = node.children.get(by), at + 1
            if node is None:
                node = Node(key[at:])
                above.children.put(by, node)


COUNTS = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE_SCHEMA = (
    ", ".join(f"{c} long" for c in COUNTS)
    + ", parent_conv_id long, parent_border long, border long, left boolean, above long, ends_sha256 string, ends string,"
    " slice long, first_key binary, last_key binary")


def turn_sizes(key: bytes) -> np.ndarray:
    """Bytes of text in the first 0, 1, 2, ... turns of a key."""
    ids = np.frombuffer(key, np.uint8).reshape(-1, WIDTH)[:, DIGEST_BYTES:]
    return np.r_[0, np.cumsum(np.ascontiguousarray(ids).view(">u4").ravel().astype(np.int64))]


def member_text(members: array) -> str:
    return ",".join(map(str, members))


class SliceNodes:
    """The nodes at turn ends of one slice of sorted keys, with their figures within the slice.

    A node on the way to the first or last key may go on in a neighbouring
    slice. It gets a ``border`` number: twice its depth, plus one on the way
    to the last key.
    """

    def __init__(self, keys: list[bytes], members: list[int]):
        tree = RadixTree()
        ends = [tree.add(key, member) for key, member in zip(keys, members, strict=True)]
        self.first, self.last = ends[0], ends[-1]
        self.above = turn_sizes(keys[0])
        self.counts = {name: array("q") for name in COUNTS}
        self.parents, self.parent_borders = array("q"), array("q")
        self.borders, self.ends = {}, {}
        # Children are summed up before their node; an explicit stack, since chains of nodes can be long.
        waiting, done = [(tree.root, 0, False)], []
        while waiting:
            node, start, opened = waiting.pop()
            kids = [] if node.children is None else [k for k in node.children.nodes if k is not None]
            if kids and not opened:
                waiting.append((node, start, True))
                waiting.extend((k, start + len(node.path) + 1, False) for k in kids)
                continue
            below = done[len(done) - len(kids):]
            del done[len(done) - len(kids):]
            done.append(self._sum(node, start, below))

    def _sum(self, node: Node, start: int, below: list[tuple]) -> tuple:
        """Rows for the turn ends on the path of ``node``; what its parent needs to go on."""
        if len(below) == 1:
            least, members, leaves, saved, tops, left, right = below[0]
        else:
            least = min((b[0] for b in below), default=None)
            members, leaves, saved = (sum(b[k] for b in below) for k in (1, 2, 3))
            tops = [t for b in below for t in b[4]]
            left, right = any(b[5] for b in below), any(b[6] for b in below)
        own = node.ends
        if own is not None:
            least = own[0] if least is None else min(least, own[0])
            members += len(own)
            left, right = left or node is self.first, right or node is self.last
        # A turn's size never lies across two nodes: ids that differ do so in their digests.
        for depth in range((start + len(node.path)) // WIDTH, (start - 1) // WIDTH, -1):
            at = depth * WIDTH - start
            saved += (members - 1) * int.from_bytes(node.path[max(at - SIZE_BYTES, 0): at], "big")
            leaves = leaves or 1
            row = len(self.parents)
            for name, value in zip(COUNTS, (least, depth, members, len(tops), leaves, saved), strict=True):
                self.counts[name].append(value)
            self.parents.append(-1)
            self.parent_borders.append(-1)
            border = 2 * depth + right if left or right else -1
            if border >= 0:
                self.borders[row] = (border, left)
            if own is not None:
                self.ends[row], own = own, None
            for top in tops:
                self.parents[top], self.parent_borders[top] = least, border
            tops = [row]
        return least, members, leaves, saved, tops, left, right

    def table(self, number: int, first_key: bytes, last_key: bytes) -> pa.RecordBatch:
        n = len(self.parents)
        borders = [self.borders.get(row) for row in range(n)]
        depths = self.counts["depth"]
        ends = [self.ends.get(row) for row in range(n)]
        root = [d == 0 for d in depths]
        inner = np.frombuffer(self.parent_borders, np.int64) < 0
        columns = [pa.array(np.frombuffer(self.counts[c], np.int64)) for c in COUNTS] + [
            pa.array(np.frombuffer(self.parents, np.int64), mask=~inner),
            pa.array(np.frombuffer(self.parent_borders, np.int64), mask=inner),
            pa.array([b and b[0] for b in borders], pa.int64()),
            pa.array([b and b[1] for b in borders], pa.bool_()),
            pa.array([int(self.above[max(d - 1, 0)]) if b and b[1] else None for b, d in zip(borders, depths, strict=True)], pa.int64()),
            pa.array([NO_ENDS if e is None else None if b else hashlib.sha256(member_text(e).encode()).hexdigest()
                      for b, e in zip(borders, ends, strict=True)], pa.string()),
            pa.array([member_text(e) if b and e is not None else None for b, e in zip(borders, ends, strict=True)], pa.string()),
            pa.array(np.full(n, number)),
            pa.array([first_key if r else None for r in root], pa.binary()),
            pa.array([last_key if r else None for r in root], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODE_SCHEMA.split(", ")])


def slice_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one slice of sorted ``key``, ``conv_id`` rows."""
    keys, members, number = [], [], None
    for batch in batches:
        keys += batch.column("key").to_pylist()
        members += batch.column("conv_id").to_pylist()
        number = batch.column("slice")[0].as_py() if batch.num_rows else number
    if keys:
        table = SliceNodes(keys, members).table(number, keys[0], keys[-1])
        for at in range(0, table.num_rows, 10_000):
            yield table.slice(at, 10_000)


EDGE_SCHEMA = "slice long, shared long, shared_bytes long, owners array<long>, goes_on boolean"


def slice_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each slice joins the one before: the turns that its first key shares with the last key there.

    ``owners`` names the slice in which each shared node comes up first, and
    ``goes_on`` tells that the slice's last key begins the next one's first.
    """
    fields = [c.split()[0] for c in EDGE_SCHEMA.split(", ")]
    before, waiting = None, None
    for batch in batches:
        for row in batch.to_pylist():
            first, last, number = row["first_key"], row["last_key"], row["slice"]
            shared = -1 if before is None else _common(before, first) // WIDTH
            if waiting:
                yield pa.RecordBatch.from_pylist([{**waiting, "goes_on": shared * WIDTH == len(before)}], EDGES)
            owners = [] if before is None else owned[: shared + 1]
            waiting = dict(zip(fields, (number, shared, int(turn_sizes(first)[max(shared, 0)]), owners), strict=False))
            kept = owners[: _common(first, last) // WIDTH + 1]
            owned, before = kept + [number] * (len(last) // WIDTH + 1 - len(kept)), last
    if waiting:
        yield pa.RecordBatch.from_pylist([{**waiting, "goes_on": False}], EDGES)


EDGES = pa.schema([("slice", pa.int64()), ("shared", pa.int64()), ("shared_bytes", pa.int64()),
                   ("owners", pa.list_(pa.int64())), ("goes_on", pa.bool_())])


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the joined ``ends`` of each node, whose rows come one after the other."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([{**node, "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for part in batch.to_pylist():
            ends = part.pop("ends").encode()
            part.pop("slice")
            if part == node:
                digest.update(b"," + ends)
            else:
                if node:
                    yield row()
                node, digest = part, hashlib.sha256(ends)
    if node:
        yield row()


def conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id`` and ``key`` of each conversation: the ids of its turns in order."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    size = lambda c: F.lpad(F.hex(F.octet_length(c).cast("long")), 2 * SIZE_BYTES, "0")
    ids = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role").alias("role"), text("text").alias("text"),
    ).select("conv_id", "turn", F.concat(
        F.substring(F.sha2(F.concat(size("role"), "role", "text").cast("binary"), 256), 1, 2 * DIGEST_BYTES), size("text"),
    ).alias("id"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "id")))
    keys = ids.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["id"]), "")).alias("key"))
    if conversations is None:
        return keys
    every = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(keys, "conv_id", "left").withColumn("key", F.coalesce("key", F.lit(b"")))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, the least conversation that begins so; ``depth`` in
    turns, 0 for the root; ``parent_conv_id``, the same of the beginning one
    turn shorter; ``n_convs`` that begin so; ``n_children``; ``n_leaves``, the
    nodes without children from here on; ``saved_bytes``, the text that
    sharing this node and those below it saves; and ``ends_sha256``, a digest of the ids of
    the conversations that end here, ascending and joined by commas.

    ``conversations`` adds ids without turns, which end at the root. Turns are
    taken in the order of ``turn``, missing ones first, then of their digests.
    Missing roles and texts count as empty. A repeated row is one more turn.
    Rows without ``conv_id`` belong to no conversation and are left out. Empty
    tables give no rows.

    The digest runs over all ids of a node in order, so those of one very
    often repeated conversation pass through one task, in parts.
    """
    spark = turns.sparkSession
    keys = stored(conversation_keys(turns, conversations), "conversation_keys")
    total = keys.agg(F.sum(F.octet_length("key") + 8)).first()[0] or 0
    n = max(math.ceil(total / slice_bytes), spark.sparkContext.defaultParallelism)
    dealt = keys.repartitionByRange(n, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    nodes = stored(dealt.withColumn("slice", F.spark_partition_id().cast("long")).mapInArrow(slice_nodes, NODE_SCHEMA), "prefix_nodes")

    # Two keys a slice: the slices' number bounds this step, which needs them in order.
    edges = nodes.where("depth = 0").select("slice", "first_key", "last_key").coalesce(1).sortWithinPartitions("slice")
    edges = stored(edges.mapInArrow(slice_edges, EDGE_SCHEMA), "slice_edges")
    shared = F.col("left") & (F.col("depth") <= F.col("shared"))
    border = nodes.where(F.col("border").isNotNull()).join(edges, "slice").select(
        F.when(shared, F.get("owners", F.col("depth").cast("int"))).otherwise(F.col("slice")).alias("owner"),
        F.when(shared, 2 * F.col("depth") + 1).otherwise(F.col("border")).alias("place"),
        "slice", "border", "conv_id", "depth", "n_convs", "parent_border", "ends",
        # Children, leaves and texts that two slices both hold count once.
        (F.col("n_children") - (shared & (F.col("depth") < F.col("shared"))).cast("long")).alias("n_children"),
        (F.col("n_leaves") - (F.col("goes_on") & (F.col("border") % 2 == 1)).cast("long")).alias("n_leaves"),
        (F.col("saved_bytes") + F.when(shared, F.col("shared_bytes") - F.col("above")).otherwise(0)).alias("saved_bytes"))
    border = stored(border, "border_nodes")
    digests = border.where(F.col("ends").isNotNull()).select("owner", "place", "slice", "ends").repartition(
        "owner", "place").sortWithinPartitions("owner", "place", "slice").mapInArrow(
            digest_members, "owner long, place long, ends_sha256 string")
    whole = border.groupBy("owner", "place").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.min_by("parent_border", "slice").alias("parent_border"))
    whole = stored(whole.join(digests, ["owner", "place"], "left"), "whole_border_nodes")

    parents = border.select("owner", "place", "slice", F.col("border").alias("parent_border")).join(
        whole.select("owner", "place", F.col("conv_id").alias("border_parent")), ["owner", "place"]).drop("owner", "place")
    figures = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "parent_conv_id", "parent_border", "slice"]
    inner = nodes.where(F.col("border").isNull()).select(*figures, "ends_sha256")
    joined = whole.withColumn("parent_conv_id", F.lit(None).cast("long")).withColumnRenamed("owner", "slice").select(
        *figures, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    return inner.unionByName(joined).join(parents, ["slice", "parent_border"], "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "border_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_bytes", "ends_sha256")
