"""Approximate reports against exact figures, and boosted models against their least held-out quality."""

from __future__ import annotations

import os

import pandas as pd
from oracle import duckdb_rows

from carepulse.plans import models, visits

PATIENTS = """
SELECT strftime(appointment_date, '%Y-%m') AS month, count(DISTINCT appointment_id) AS visits, count(DISTINCT patient_id) AS exact
FROM appointments WHERE appointment_date IS NOT NULL GROUP BY 1
"""
WAITS = """
SELECT department_id, list(w) AS waits
FROM (SELECT DISTINCT appointment_id, department_id, wait_time_mins AS w FROM appointments WHERE status = 'Completed' AND wait_time_mins IS NOT NULL)
GROUP BY 1
"""


def test_distinct_patients_lie_within_the_error(spark, data_root):
    # The larger tables have months above and below the bound for exact counts.
    folder = os.path.join(data_root, "sf0.1")
    both = duckdb_rows(PATIENTS, folder).merge(visits.approx_distinct_patients_by_month(spark, folder).toPandas(), on="month", how="outer")
    off = (both.patients_estimate - both.exact).abs() / both.exact
    assert (both.visits_x == both.visits_y).all() and (off <= 0.1).all() and (off <= 0.05).mean() >= 0.95
    assert (off[both.exact <= 1000] == 0).all() and (both.exact > 1000).any()


def test_wait_percentiles_lie_within_the_rank_error(spark, sf001):
    both = duckdb_rows(WAITS, sf001).merge(visits.approx_wait_percentiles_by_department(spark, sf001).toPandas(), on="department_id", how="outer")
    for row in both.itertuples():
        waits = pd.Series(row.waits)
        assert len(waits) == row.visits
        for q, wait in ((0.5, row.p50), (0.9, row.p90)):
            assert (waits == wait).any() and (waits < wait).mean() <= q + 0.01 and (waits <= wait).mean() >= q - 0.01


def test_boosted_waits_explain_enough(spark, sf001):
    rows = models.wait_time_gbt_model(spark, sf001).toPandas()
    assert 1 - (rows.residual**2).sum() / ((rows.actual - rows.actual.mean()) ** 2).sum() >= 0.15


def test_boosted_noshow_chances_rank_well(spark, sf001):
    rows = models.noshow_gbt_model(spark, sf001).toPandas()
    ranks, missed = rows.probability.rank(), rows.is_noshow == 1
    area = (ranks[missed].sum() - missed.sum() * (missed.sum() + 1) / 2) / (missed.sum() * (~missed).sum())
    assert area >= 0.55
