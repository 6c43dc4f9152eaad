"""Newly submitted claims scored as they arrive, by a stored rejection model.

The model is trained once and stored with the category codes that it was
trained on. Scoring only loads it, so a stream, a batch and a later rerun give
a claim the same chance. Each micro-batch writes its scores to a folder of its
own; a batch that is run again after a failure replaces that folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import schemas
from carepulse.operators.encoding import fit_codes
from carepulse.operators.trees import TreeModel
from carepulse.plans import features as feat
from carepulse.plans.models import CLAIM_FOREST, fit, predict, score_column
from carepulse.plans.scoring import CLAIM_RISK_CUT
from carepulse.session import work_dir
from carepulse.sources.sinks import materialize
from carepulse.sources.tables import Tables, table_path
from carepulse.streaming.claims import StreamRun, new_stream_run, read_feed

SCORES_SCHEMA = "claim_id long, submission_date date, probability double, at_risk int"
# Claims from this date on are scored; earlier ones train the model.
SCORED_FROM = datetime.date(2024, 7, 1)


def _rows(claims: DataFrame, t: Tables) -> DataFrame:
    return feat.claim_rows(claims, t.billing, t.appointments, t.insurers, t.patients, t.departments)


def store_claim_model(spark: SparkSession, t: Tables, before: datetime.date, path: str) -> str:
    """Train on decided claims submitted before a date; store model and codes at ``path``, which must be new."""
    claims = feat.decided(t.insurance_claims.where(F.col("submission_date") < F.lit(before)))
    rows = materialize(spark, _rows(claims, t), "claim_train_rows")
    codes = fit_codes(rows, *feat.CLAIM_CODES)
    train = materialize(spark, feat.claim_feature_columns(feat.code_with(rows, codes, feat.CLAIM_CODES)), "claim_train")
    fit(CLAIM_FOREST, train).save(spark, f"{path}/model")
    codes.write.parquet(f"{path}/codes")
    return path


def score_claims(spark: SparkSession, claims: DataFrame, t: Tables, path: str) -> DataFrame:
    """Chance of rejection of each of ``claims`` by the model stored at ``path``, whatever their status."""
    model, codes = TreeModel.load(spark, f"{path}/model"), spark.read.parquet(f"{path}/codes")
    features = feat.claim_feature_columns(feat.code_with(_rows(claims, t), codes, feat.CLAIM_CODES))
    scored = predict(model, CLAIM_FOREST, features).select(
        "claim_id", "probability", score_column(F.col("probability"), CLAIM_RISK_CUT, "at_risk"))
    return claims.select("claim_id", "submission_date").join(scored, "claim_id").select(
        "claim_id", "submission_date", "probability", "at_risk")


def run_claim_scoring(spark: SparkSession, claims: DataFrame, t: Tables, path: str, run: StreamRun) -> DataFrame:
    """Score the claims that have arrived in the stream ``claims`` since ``run`` last stopped; all scores so far."""
    def score(batch: DataFrame, batch_id: int) -> None:
        score_claims(spark, batch, t, path).write.mode("overwrite").parquet(f"{run.log}/batch={batch_id}")

    spark.createDataFrame([], SCORES_SCHEMA).write.mode("overwrite").parquet(f"{run.log}/batch=-1")
    claims.writeStream.option("checkpointLocation", run.checkpoint).trigger(availableNow=True).foreachBatch(score).start().awaitTermination()
    return spark.read.schema(SCORES_SCHEMA).parquet(f"{run.log}/batch=*")


def claim_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims submitted since July 2024, read as a stream, with their chance of rejection by a stored model."""
    t = Tables(spark, data_dir)
    path = store_claim_model(spark, t, SCORED_FROM, work_dir(spark, "claim_model"))
    claims = read_feed(spark, table_path(data_dir, "insurance_claims"), schema=schemas.TABLES["insurance_claims"])
    return run_claim_scoring(
        spark, claims.where(F.col("submission_date") >= F.lit(SCORED_FROM)), t, path, new_stream_run(spark, "claim_scores"))
