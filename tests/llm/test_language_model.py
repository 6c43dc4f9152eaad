"""The hidden Markov language model against plain counts and sums over all state paths. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepulse.llm import hmm


def made_up_corpus(texts):
    """Texts of two made-up languages with words of their own, most of them rare."""
    rng = random.Random(3)
    words = [[f"{letter}{'xyz'[k % 3]}{k}" for k in range(300)] for letter in "ab"]
    return [(i, " ".join(words[i % 2][int(300 * rng.random() ** 3)] for _ in range(60))) for i in range(texts)]


def test_counts_match_and_rare_words_tell_states_apart(spark):
    docs = [*made_up_corpus(200), (200, None), (201, "Never seen"), (202, "AX0 ax0\tax0")]
    held_out = lambda i: i % 7 == 2
    train_on = F.col("doc_id") % 7 != 2
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    score = lambda **more: {r.doc_id: r for r in hmm.score_texts(frame, train_on, frequent=20, **more).collect()}
    got, flat = score(states=2, rounds=8), score(states=1, rounds=1)
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""] for i, t in docs}
    counts = Counter(w for i, t in tokens.items() if not held_out(i) for w in t)
    n = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
        assert got[i].score < 0
    # Each text is in one language, so knowing it is worth almost one bit a word, rare words included.
    gain = [(got[i].score - flat[i].score) / 60 for i in range(200) if held_out(i)]
    assert np.mean(gain) > 0.7 * math.log10(2)


def test_forward_recursion_equals_the_sum_over_state_paths():
    model = hmm.Model.random(3, 5, seed=1)
    texts = [[0, 4, 2, 2], [3], [1, 1, 0]]
    got = model.log_likelihoods(np.concatenate(texts), np.array([len(t) for t in texts]), model.emit)
    for text, value in zip(texts, got, strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(path))
            total += p * math.prod(model.emit[w, s] for w, s in zip(text, path, strict=True))
        assert value == pytest.approx(math.log10(total))


def test_chances_of_a_class_add_up_to_one(spark):
    uses = [[3.0, 0.0], [0.5, 0.5], [0.0, 7.0]]
    chances = hmm.WordChances.from_uses(spark.createDataFrame([(4, u) for u in uses], "shape int, uses array<float>"), 2)
    unseen = [0.0, 0.0]
    assert chances(np.full(4, 4), np.array([*uses, unseen])).sum(0) == pytest.approx([1, 1])


def test_uses_go_to_their_places():
    found = pa.array([[{"place": 1, "uses": [1.0, 2.0]}], None, [{"place": 0, "uses": [3.0, 4.0]}]],
                     pa.list_(pa.struct([("place", pa.int32()), ("uses", pa.list_(pa.float32()))])))
    assert hmm.known_uses(found, np.array([0, 2, 3]), 5, 2).tolist() == [[0, 0], [1, 2], [0, 0], [3, 4], [0, 0]]
