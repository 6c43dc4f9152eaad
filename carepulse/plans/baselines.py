"""Evaluation reports on stand-in predictions.

A stand-in rejection score (the insurer's published rejection rate) and a
stand-in waiting-time prediction (the department's mean wait) give fixed,
model-free predictions, so the evaluation operators can be checked exactly
and serve as the baseline any trained model has to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.aggregates import equal_width_histogram
from carepulse.operators.evaluation import classification_report, confusion_matrix, regression_metrics, roc_curve
from carepulse.operators.joins import broadcast_if_small, join_dimension
from carepulse.plans.common import APPROVED, COMPLETED, REJECTED, status_is, visits_once
from carepulse.sources.sinks import materialize
from carepulse.sources.tables import Tables

DEFAULT_CUT = 0.15


def rejection_scores(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Decided claims with label (1 = rejected) and score = insurer's published rate / 100."""
    decided = claims.where(F.col("claim_status").isin(APPROVED, REJECTED)).select(
        "claim_id", "insurer_id", F.when(status_is("claim_status", REJECTED), 1).otherwise(0).alias("label")
    )
    rates = insurers.select("insurer_id", "rejection_rate_pct").dropDuplicates(["insurer_id"])
    scored = join_dimension(decided, rates, "insurer_id", "left")
    return scored.select(
        "claim_id", "label", F.coalesce(F.col("rejection_rate_pct") / 100.0, F.lit(0.0)).alias("score")
    )


def _decisions(claims: DataFrame, insurers: DataFrame, cut: float) -> DataFrame:
    s = rejection_scores(claims, insurers)
    return s.withColumn("prediction", F.when(F.col("score") > cut, 1).otherwise(0))


def rejection_score_confusion(spark: SparkSession, data_dir: str, cut: float = DEFAULT_CUT) -> DataFrame:
    t = Tables(spark, data_dir)
    return confusion_matrix(_decisions(t.insurance_claims, t.insurers, cut), "label", "prediction")


def rejection_score_classification_report(
    spark: SparkSession, data_dir: str, cut: float = DEFAULT_CUT
) -> DataFrame:
    t = Tables(spark, data_dir)
    return classification_report(_decisions(t.insurance_claims, t.insurers, cut), "label", "prediction")


def rejection_score_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return roc_curve(rejection_scores(t.insurance_claims, t.insurers), "label", "score")


_SCORES_SQL = """
SELECT c.claim_id, CASE WHEN c.claim_status = 'Rejected' THEN 1 ELSE 0 END AS label,
       coalesce(i.rejection_rate_pct / 100.0, 0.0) AS score
FROM insurance_claims c LEFT JOIN insurers i ON c.insurer_id = i.insurer_id
WHERE c.claim_status IN ('Approved', 'Rejected')
"""

REJECTION_SCORE_CONFUSION_SQL = f"""
WITH s AS ({_SCORES_SQL}), p AS (SELECT label, CASE WHEN score > 0.15 THEN 1 ELSE 0 END AS pred FROM s),
grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted))
SELECT actual::INTEGER AS actual, predicted::INTEGER AS predicted,
       (SELECT count(*) FROM p WHERE label = actual AND pred = predicted) AS count,
       100.0 * (SELECT count(*) FROM p WHERE label = actual AND pred = predicted)
             / nullif((SELECT count(*) FROM p), 0) AS pct_of_total
FROM grid
"""

REJECTION_SCORE_ROC_SQL = f"""
WITH s AS ({_SCORES_SQL}),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM s),
t AS (SELECT DISTINCT score AS threshold FROM s),
pts AS (SELECT threshold,
               (SELECT count(*) FROM s WHERE label = 1 AND score >= threshold) AS tp,
               (SELECT count(*) FROM s WHERE label = 0 AND score >= threshold) AS fp FROM t),
auc AS (SELECT (SELECT count(*) FROM s a, s b WHERE a.label = 1 AND b.label = 0 AND a.score > b.score)
             + 0.5 * (SELECT count(*) FROM s a, s b WHERE a.label = 1 AND b.label = 0 AND a.score = b.score) AS w)
SELECT threshold, tp / P AS tpr, fp / N AS fpr, (SELECT w FROM auc) / (P * N) AS auc
FROM pts, tot WHERE P > 0 AND N > 0
"""


def department_mean_wait_predictions(appointments: DataFrame) -> DataFrame:
    """Completed visits' waits with the department's mean wait as prediction, and the residual.

    One row per department and waiting time, with the number of such visits
    in ``visits``: a few thousand rows, stored once, stand for all of them.
    """
    once = visits_once(
        appointments.where(status_is("status", COMPLETED) & F.col("wait_time_mins").isNotNull()).select(
            "appointment_id", "department_id", "wait_time_mins"
        )
    )
    waits = materialize(appointments.sparkSession, once.groupBy("department_id", "wait_time_mins").agg(
        F.count(F.lit(1)).alias("visits")
    ), "waits")
    means = waits.groupBy(F.col("department_id").alias("_d")).agg(
        (F.sum(F.col("wait_time_mins") * F.col("visits")) / F.sum("visits")).alias("predicted")
    )
    # eqNullSafe: visits with a null department share one group mean, like any other value.
    joined = waits.join(broadcast_if_small(means), F.col("department_id").eqNullSafe(F.col("_d")))
    return joined.select(
        F.col("wait_time_mins").cast("double").alias("actual"),
        "predicted",
        (F.col("wait_time_mins") - F.col("predicted")).alias("residual"),
        "visits",
    )


def wait_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = department_mean_wait_predictions(Tables(spark, data_dir).appointments)
    return regression_metrics(p, "actual", "predicted", "visits")


def wait_baseline_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    p = department_mean_wait_predictions(Tables(spark, data_dir).appointments)
    h = equal_width_histogram(p, "residual", bins, weight="visits")
    return h.withColumn("mean_residual", p.select(F.sum(F.col("residual") * F.col("visits")) / F.sum("visits")).scalar())


_BASELINE_SQL = """
WITH v AS (SELECT DISTINCT appointment_id, department_id, wait_time_mins FROM appointments
           WHERE status = 'Completed' AND wait_time_mins IS NOT NULL),
m AS (SELECT department_id, avg(wait_time_mins) AS predicted FROM v GROUP BY department_id)
SELECT v.wait_time_mins::DOUBLE AS actual, m.predicted, v.wait_time_mins - m.predicted AS residual
FROM v JOIN m ON v.department_id IS NOT DISTINCT FROM m.department_id
"""

WAIT_BASELINE_METRICS_SQL = f"""
WITH p AS ({_BASELINE_SQL})
SELECT count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
       1 - sum(residual * residual) / nullif(sum((actual - (SELECT avg(actual) FROM p)) ^ 2), 0) AS r2
FROM p
"""


def _residual_histogram_sql() -> str:
    from carepulse.plans.visits import histogram_sql

    h = histogram_sql(f"SELECT residual AS v FROM ({_BASELINE_SQL})", 30)
    return f"SELECT *, (SELECT avg(residual) FROM ({_BASELINE_SQL})) AS mean_residual FROM ({h})"


WAIT_BASELINE_RESIDUAL_HISTOGRAM_SQL = _residual_histogram_sql()
