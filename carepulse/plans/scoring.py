"""Batch scoring: open claims at risk of rejection and upcoming appointments at risk of a no-show.

A model is trained on every labelled row, the category codes are fitted on
those training rows only, and the unlabelled rows are coded with the same
codes (a value never seen in training gets one extra code). Scores are
written to a fresh folder under the shared root and read back, so the job
leaves its output as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.plans import features as feat
from carepulse.plans.common import PENDING, UNDER_REVIEW
from carepulse.plans.models import CLAIM_FOREST, NOSHOW_FOREST, fit, predict, score_column
from carepulse.sources.sinks import materialize
from carepulse.sources.tables import Tables

CLAIM_RISK_CUT = 0.4
NOSHOW_RISK_CUT = 0.3


def score_open_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending or under-review claim with its chance of rejection and an at-risk flag."""
    t = Tables(spark, data_dir)
    rows = feat.claim_rows(t.insurance_claims, t.billing, t.appointments, t.insurers, t.patients, t.departments)
    rows = materialize(spark, rows, "claim_rows")
    labelled = feat.decided(rows)
    open_claims = rows.where(F.col("claim_status").isin(PENDING, UNDER_REVIEW))
    train = materialize(
        spark, feat.claim_feature_columns(feat.encode_with(labelled, labelled, feat.CLAIM_CODES)), "claim_train"
    )
    scoring = feat.claim_feature_columns(feat.encode_with(open_claims, labelled, feat.CLAIM_CODES))
    model = fit(CLAIM_FOREST, train)
    scored = predict(model, CLAIM_FOREST, scoring).select(
        "claim_id", "probability", score_column(F.col("probability"), CLAIM_RISK_CUT, "at_risk")
    )
    return materialize(spark, scored, "open_claim_scores")


def score_upcoming_noshows(
    spark: SparkSession, data_dir: str, period_end: str = schemas.PERIOD_END
) -> DataFrame:
    """Appointments dated after the data period with their chance of a no-show and a flag."""
    t = Tables(spark, data_dir)
    rows = materialize(spark, feat.visit_rows(t.appointments, t.departments, t.doctors, t.patients), "visit_rows")
    end = F.to_date(F.lit(period_end))
    past = rows.where(F.col("appointment_date") <= end)
    upcoming = rows.where(F.col("appointment_date") > end)
    train = materialize(
        spark, feat.noshow_feature_columns(feat.encode_with(past, past, feat.VISIT_CODES)), "noshow_train"
    )
    scoring = feat.noshow_feature_columns(feat.encode_with(upcoming, past, feat.VISIT_CODES))
    model = fit(NOSHOW_FOREST, train)
    scored = predict(model, NOSHOW_FOREST, scoring).select(
        "appointment_id", "probability", score_column(F.col("probability"), NOSHOW_RISK_CUT, "flag")
    )
    return materialize(spark, scored, "upcoming_noshow_scores")
