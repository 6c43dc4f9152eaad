"""Stored model, calibrated chances and overdue alerts: agreement, restarts and held-out error."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.plans.calibration import calibrated_rejection_risk
from carepulse.sources.tables import Tables
from carepulse.streaming import overdue, scoring
from carepulse.streaming.claims import new_stream_run, read_feed


def test_stored_model_scores_alike_in_stream_batch_and_restart(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    path = scoring.store_claim_model(spark, t, scoring.SCORED_FROM, str(tmp_path / "model"))
    claims = t.insurance_claims.where(F.col("submission_date") >= F.lit(scoring.SCORED_FROM)).repartition(1, "claim_id")
    early, late = claims.where("claim_id % 2 = 0"), claims.where("claim_id % 2 = 1")
    folder, run = str(tmp_path / "arriving"), new_stream_run(spark, "scores_test")
    seen = []
    for part in (early, late, None):
        if part is not None:
            part.write.mode("append").parquet(folder)
        arriving = read_feed(spark, folder, schema=schemas.TABLES["insurance_claims"])
        seen.append(sorted(map(tuple, scoring.run_claim_scoring(spark, arriving, t, path, run).collect())))
    want = sorted(map(tuple, scoring.score_claims(spark, claims, t, path).collect()))
    assert len(seen[0]) == early.count() and seen[1] == seen[2] == want
    assert len(want) == claims.count() and all(0 <= p <= 1 and flag == (p > 0.4) for _, _, p, flag in want)


def test_calibrated_chances_match_actual_rejections(spark, sf001):
    rows = calibrated_rejection_risk(spark, sf001).toPandas()
    assert len(rows) >= 1000 and rows.claim_id.is_unique
    error = lambda p: ((p - rows.is_rejected) ** 2).mean()
    assert error(rows.probability) < error(rows.raw_probability)
    assert abs(rows.probability.mean() - rows.is_rejected.mean()) < 0.05
    assert rows.sort_values(["raw_probability", "probability"]).probability.is_monotonic_increasing
    assert ((rows.probability > 0.4) == (rows.at_risk == 1)).all()


# Made-up updates: claim, update, status, day of January on which it happened and arrived.
UPDATES = [(1, 1, "Pending", 2), (2, 2, "Pending", 2), (3, 3, "Pending", 3), (2, 4, "Approved", 9), (1, 5, "Under Review", 10),
           (4, 6, "Pending", 20), (3, 7, "Rejected", 21), (1, 8, "Approved", 25), (5, 9, "Pending", 25)]


@pytest.mark.parametrize("cuts", [[9], [3, 6, 9], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_each_overdue_claim_alerts_once_across_restarts(spark, tmp_path, cuts):
    due = spark.createDataFrame([(c, 7, f"2024-01-{d}") for c, d in ((1, 10), (2, 10), (3, 12), (4, 15), (5, 25))],
                                "claim_id long, insurer_id long, due text".replace("text", "string")).select(
        "claim_id", "insurer_id", F.to_date("due").alias("due_date"))
    folder, run, at = str(tmp_path / "feed"), new_stream_run(spark, "overdue_test"), 0
    for cut in cuts:
        rows = [(u, c, s, None, None, None, f"2024-01-{d:02} 08:00:00", f"2024-01-{d:02} 09:00:00") for c, u, s, d in UPDATES[at:cut]]
        names = [f.name for f in schemas.CLAIM_UPDATES.fields]
        frame = spark.createDataFrame(rows, "update_id long, claim_id long, claim_status string, processing_days int, "
                                            "approved_amount decimal(18,2), rejection_code string, updated_at string, received_at string")
        frame = frame.withColumns({c: F.to_timestamp(c) for c in ("updated_at", "received_at")}).select(names)
        frame.coalesce(1).write.mode("append").parquet(folder)
        got = overdue.run_overdue_alerts(spark, read_feed(spark, folder), due, run).collect()
        at = cut
    assert sorted((r.claim_id, r.known_status) for r in got) == [(1, "Under Review"), (3, "Pending"), (4, None)]
    assert os.listdir(run.log)
