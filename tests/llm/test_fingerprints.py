"""Sketches against exact shingle sets. All texts are made up for the tests."""

from __future__ import annotations

import functools
import random

import numpy as np
import pytest

from carepulse.llm.fingerprints import SHINGLE_BYTES, containment, likeness, merge, sketch


def shingles(text):
    data = text.encode()
    return {data[i: i + SHINGLE_BYTES] for i in range(len(data) - SHINGLE_BYTES + 1)}


def made_up(rng, size):
    return "".join(rng.choice("abcdefghij ") for _ in range(size))


@pytest.mark.parametrize("one_in", [1, 16, 1024])
def test_merged_parts_give_the_sketch_of_the_whole(one_in):
    rng = random.Random(1)
    text = made_up(rng, 5000)
    # Parts overlap by one byte less than a shingle, so together they have all shingles of the text.
    cuts = [0, *sorted(rng.sample(range(1, 4980), 60)), 4980]
    parts = [sketch(text[a: b + SHINGLE_BYTES - 1], one_in) for a, b in zip(cuts, cuts[1:], strict=False)]
    parts.append(sketch(text[4980 - 1:], one_in))
    parts.append(sketch("", one_in))
    rng.shuffle(parts)
    whole = functools.reduce(lambda a, b: merge(a, b, one_in), parts)
    assert np.array_equal(whole, sketch(text, one_in))


def test_likeness_and_containment_are_near_the_exact_shares():
    rng = random.Random(2)
    short, rest = made_up(rng, 20_000), made_up(rng, 400_000)
    long = rest[:200_000] + short[:15_000] + rest[200_000:]
    a, b = shingles(short), shingles(long)
    x, y = sketch(short, 16), sketch(long, 16)
    assert containment(x, y, 16) == pytest.approx(len(a & b) / len(a), abs=0.05)
    assert likeness(x, y) == pytest.approx(len(a & b) / len(a | b), abs=0.01)
    assert containment(sketch(short, 1), sketch(long, 1), 1) == pytest.approx(len(a & b) / len(a), abs=1e-3)


def test_empty_and_very_short_texts():
    assert containment(sketch("", 16), sketch("any text at all", 16), 16) == 1.0
    assert containment(sketch("some twenty letters!", 1 << 20), sketch("x" * 5000, 1 << 20), 1 << 20) is None
    assert len(merge(sketch("", 16), sketch("", 16), 16)) == 0
