"""Token counts, prefix trees and repeating runs against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from carepulse.llm import periodic_runs, prefix_trie, reports, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, id string, content string, runs int"
ODD = [(1, None, "x", "a", 1), (2, "", None, None, 2), (3, " \n\t", "x", "b", 3), (4, "one", "x", "c", 4),
       (5, "same words here again " * 9, "x", "d", 5), (6, "same words here again " * 9, "x", "e", 6),
       (6, "same words here again " * 9, "x", "e", 6), (None, "no id", "x", "f", 7), (8, "long" * 30_000, "x", "g", 8),
       (9, "word " * 20_000, "x", "h", 9), (10, "é ß 漢字 \U0001f600 a▁b", "x", "i", 10), (11, "é ß 漢字 \U0001f600 a b", "x", "i", 11)]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_token_counts_agree_with_library_and_known_texts_are_not_encoded(spark, tmp_path, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    want = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t, *_ in ODD]
    docs = spark.createDataFrame(ODD, SCHEMA)
    assert ordered(token_counts.count_tokens(docs, MODEL, str(tmp_path)).collect()) == ordered(want)
    [version] = list(tmp_path.iterdir())
    contents = {(t or "").replace("▁", " ") for _, t, *_ in ODD}
    assert spark.read.parquet(str(version)).count() == len(contents)

    encoded = []
    encode = token_counts.encode_counts
    monkeypatch.setattr(token_counts, "encode_counts", lambda texts, model: encoded.append(texts.count()) or encode(texts, model))
    more = docs.unionByName(spark.createDataFrame([(12, "one more", "", "", 0)], SCHEMA))
    got = token_counts.count_tokens(more, MODEL, str(tmp_path)).collect()
    assert ordered(got) == ordered([*want, (12, 8, len(library.encode("one more")))]) and encoded == [1]
    assert token_counts.count_tokens(docs.limit(0), MODEL, str(tmp_path)).count() == 0


def brute_nodes(turns, ids=()):
    talks = {c: [] for c in [*ids, *(t[0] for t in turns)] if c is not None}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0)):
        if conv is not None:
            talks[conv].append((role or "", text or ""))
    members, children = {}, {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(own) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return ordered(rows)


@pytest.mark.parametrize("slice_bytes", [prefix_trie.SLICE_BYTES, 400])
def test_prefix_nodes_match_brute_force(spark, slice_bytes):
    rng = random.Random(7)
    talks = {}
    for conv in range(300):
        start = talks[rng.randrange(conv)] if conv and rng.random() < 0.8 else []
        fresh = [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "é", "", None])) for _ in range(rng.randint(0, 4))]
        talks[conv] = start[: rng.randint(0, 12)] + fresh
    talks.update({1000 + k: talks[9] for k in range(150)})
    talks.update({2000 + k: [("user", "hello"), ("assistant", f"number {k}")] for k in range(120)})
    turns = [(conv, place, *turn) for conv, talk in talks.items() for place, turn in enumerate(talk)]
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.prefix_nodes(frame, ids, slice_bytes)
    assert ordered(got.collect()) == brute_nodes(turns, talks)


def test_prefix_nodes_of_odd_and_empty_tables(spark):
    turns = [(1, None, "user", "first"), (1, 3, None, None), (2, 1, "user", "first"), (2, 1, "user", "first"), (None, 1, "user", "none")]
    schema = "conv_id long, turn long, role string, text string, key string, id int, slice int"
    frame = spark.createDataFrame([(*t, "x", 1, 2) for t in turns], schema)
    assert ordered(prefix_trie.prefix_nodes(frame).collect()) == brute_nodes(turns)
    assert prefix_trie.prefix_nodes(frame.limit(0)).count() == 0


def test_radix_tree_keeps_members_in_every_layout():
    rng = random.Random(1)
    keys = [bytes(rng.randrange(256) for _ in range(rng.randint(0, 3))) for _ in range(4000)]
    tree, at = prefix_trie.RadixTree(), {}
    for member, key in enumerate(keys):
        at.setdefault(key, set()).add(id(tree.add(key, member)))
    assert all(set(tree.add(k, -1).ends) - {-1} == {m for m, other in enumerate(keys) if other == k} for k in at)
    layouts, waiting = set(), [tree.root]
    while waiting:
        node = waiting.pop()
        if node.children:
            layouts.add((node.children.keys is None, node.children.index is None))
            waiting += [k for k in node.children.nodes if k]
    assert len(layouts) == 3


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for k in range(len(words) - period + 1):
            same = k + period < len(words) and words[k] == words[k + period]
            if same and start is None:
                start = k
            if not same and start is not None:
                if k + period - start >= max(6, 4 * period):
                    found.setdefault((start, k + period), period)
                start = None
    return sorted((a, b - a, p) for (a, b), p in found.items())


def test_runs_match_brute_force():
    rng = random.Random(3)
    for _ in range(1500):
        n, kinds = rng.randint(0, 400), rng.choice([2, 3, 50])
        codes = [rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n > 8 else 0):
            start = rng.randrange(n - 4)
            period, end = rng.randint(1, max(1, (n - start) // 3)), rng.randint(start, n)
            for k in range(start, end):
                codes[k] = codes[start + (k - start) % period]
        assert list(map(tuple, periodic_runs.find_runs(np.array(codes, np.int64), n).tolist())) == brute_runs(codes)


def test_collapsed_texts_and_odd_rows(spark):
    long = [f"w{k}" for k in range(900)]
    extra = [(20, "a b " + " ".join(long * 5) + " end", "", "", 0), (21, "x " * 9 + "y y y y y y z", "", "", 0)]
    rows = [*ODD, *extra]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for i, text, *_ in rows:
        words = (text or "").split()
        runs = brute_runs(words) if i != 9 else [(0, 20_000, 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert ordered((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got) == ordered(want)
    report = {r.doc_id: r for r in reports.collapsed_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (report[20].n_runs, report[20].start, report[20].length, report[20].period, report[20].exponent_milli) == (1, 2, 4500, 900, 5000)
    assert report[21][1:6] == (2, 0, 9, 1, 9000) and report[1][1:6] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
