"""Search of the item index against scores of every item. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carepulse.llm.decontamination import ItemIndex


@pytest.mark.parametrize("n", [1, 2, 37, 400])
def test_search_equals_full_scoring(n):
    rng = random.Random(n)
    vocabulary = [f"w{k}" for k in range(300)]
    draw = lambda size: [vocabulary[int(300 * rng.random() ** 2)] for _ in range(size)]
    texts = [draw(rng.randint(1, 40)) for _ in range(n)]
    index = ItemIndex([(k, " ".join(t)) for k, t in enumerate(texts)])
    number = {w: k for k, w in enumerate(index.terms.to_pylist())}
    weights = np.zeros((n, len(number)))
    for term in range(len(number)):
        for where in range(index.starts[term * index.blocks], index.starts[(term + 1) * index.blocks]):
            weights[index.at[index.place[where]], term] = index.weight[where]
    assert np.allclose(weights.sum(1), 1)
    for k, text in enumerate(texts):
        assert {w for w, t in number.items() if weights[k, t]} == set(text)
    queries = [sorted({number[w] for w in rng.choice(texts) + draw(60) if w in number}) for _ in range(50)]
    begin = np.cumsum([0, *map(len, queries[:-1])])
    for threshold in (0.3, 0.6, 0.9):
        full = {(q, k) for q, terms in enumerate(queries) for k in np.flatnonzero(weights[:, terms].sum(1) >= threshold - 1e-12).tolist()}
        found = list(index.search(np.concatenate(queries), begin, threshold - 1e-12))
        assert len(found) == len(set(found)) and set(found) == full


def test_most_blocks_are_skipped(monkeypatch):
    texts = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(400)]
    index, read = ItemIndex(list(enumerate(texts))), []
    score = index._score
    monkeypatch.setattr(index, "_score", lambda *a: read.extend(a[4].tolist()) or score(*a))
    number = {w: k for k, w in enumerate(index.terms.to_pylist())}
    assert list(index.search(np.array([number[w] for w in texts[7].split()]), np.array([0]), 0.6)) == [(0, 7)]
    assert len(read) == 1 and index.blocks == 20
