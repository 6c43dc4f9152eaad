"""ROC points and area against a brute-force answer on small rows built here."""

from __future__ import annotations

import math
import random

import pytest
from carepulse.plans.models import classifier_series, regressor_series


def _brute(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    area = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    points = {}
    for t in {s for _, s in rows}:
        tp = sum(1 for s in pos if s >= t)
        fp = sum(1 for s in neg if s >= t)
        points[t] = (tp / len(pos), fp / len(neg))
    return area, points


def _scored_rows():
    rng = random.Random(7)
    rows = []
    for i in range(600):
        y = 1 if rng.random() < 0.3 else 0
        # Rounded scores give many ties; positives lean higher.
        s = round(min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.2))), 2)
        rows.append((y, s))
    return rows


def test_classifier_series_match_brute_force(spark):
    rows = [(y, s, int(s > 0.5)) for y, s in _scored_rows()]
    df = spark.createDataFrame(rows, "label int, probability double, prediction int")
    got = {(r["series"], r["point"]): (r["x"], r["y"], r["count"]) for r in classifier_series(df, "label").collect()}
    _, points = _brute([r[:2] for r in rows])
    want = {("roc", 1): (0.0, 0.0, 0)}
    for i, t in enumerate(sorted(points, reverse=True)):
        want["roc", i + 2] = (points[t][1], points[t][0], sum(s >= t for _, s, _ in rows))
    for y in (0, 1):
        for p in (0, 1):
            want["confusion", 2 * y + p + 1] = (y, p, sum(r[0] == y and r[2] == p for r in rows))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert got["roc", len(points) + 1] == (1.0, 1.0, len(rows))


def test_regressor_series_hold_every_residual(spark):
    df = spark.createDataFrame([(float(v),) for v in range(-20, 41)], "residual double")
    got = regressor_series(df, 30).orderBy("point").collect()
    assert [r["count"] for r in got] == [2] * 29 + [3]
    assert (got[0]["x"], got[-1]["y"]) == (-20.0, 40.0)
