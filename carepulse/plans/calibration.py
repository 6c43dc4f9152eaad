"""Chances of rejection that mean what they say.

The forest weighs classes alike, so its raw scores run far above the share of
claims that are rejected. Isotonic regression on claims that it was not
trained on learns how raw scores relate to actual rejections, and never
changes their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.splits import holdout_split
from carepulse.plans.models import CLAIM_FOREST, SEED, fit, predict, score_column, task_rows
from carepulse.plans.scoring import CLAIM_RISK_CUT
from carepulse.sources.sinks import materialize

# Scores are pooled to this many decimals before the fit, so its input stays small however many claims there are.
SCORE_DECIMALS = 4


def fit_calibration(scored: DataFrame, label: str, score: str = "probability") -> IsotonicRegressionModel:
    """A rising curve from ``score`` to the share of rows with ``label`` 1."""
    pooled = scored.groupBy(F.round(score, SCORE_DECIMALS).alias("raw")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="raw", labelCol="share", weightCol="weight").fit(pooled)


def calibrate(model: IsotonicRegressionModel, scored: DataFrame, score: str = "probability") -> DataFrame:
    """``scored`` with ``calibrated``, the chance that the curve gives for ``score``."""
    return model.copy().setFeaturesCol(score).setPredictionCol("calibrated").transform(scored)


def calibrated_rejection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out claims with their raw and calibrated chance of rejection.

    Three fifths of the decided claims train the forest, one fifth the curve.
    """
    task = CLAIM_FOREST.task
    rest, held = holdout_split(task_rows(spark, data_dir, task), task.key, 0.2, SEED, task.label)
    train, curve = holdout_split(rest, task.key, 0.25, SEED + 1, task.label)
    forest = fit(CLAIM_FOREST, train)
    model = fit_calibration(materialize(spark, predict(forest, CLAIM_FOREST, curve), "calibration_rows"), task.label)
    return calibrate(model, predict(forest, CLAIM_FOREST, held)).select(
        task.key, task.label, F.col("probability").alias("raw_probability"), F.col("calibrated").alias("probability"),
        score_column(F.col("calibrated"), CLAIM_RISK_CUT, "at_risk"))
