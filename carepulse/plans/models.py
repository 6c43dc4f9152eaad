"""Prediction models on the feature tables: claim rejection, waiting time and no-show.

Models are tree ensembles (random forests and gradient-boosted trees), grown
on executors over the distributed feature rows (``operators.trees``); only the
fitted trees come back to the driver. Each run first writes its feature table to a fresh
folder under the shared checkpoint root and reads it back, which cuts the
join lineage, lets a lost executor recompute from files instead of from the
raw tables, and fixes the row order so a seed gives the same model every run.

Splits come from ``operators.splits``: a seeded draw per key with
per-class quantile cuts, so held-out shares are exact to the sketch's error
and a split does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.aggregates import equal_width_histogram
from carepulse.operators.evaluation import _safe_ratio, confusion_matrix, cumulative_counts, roc_curve
from carepulse.operators.joint_boosting import fit_boosted
from carepulse.operators.splits import holdout_split
from carepulse.operators.trees import TreeModel, fit_forest
from carepulse.plans import features as feat
from carepulse.sources.sinks import materialize

SEED = 42
HOLDOUT_SHARE = 0.2
# Fits run at once by the reports that train several models.
PARALLELISM = 8


@dataclass(frozen=True)
class Task:
    """A prediction task: its feature table, key, target and features."""

    name: str
    key: str
    label: str
    features: list[str]
    classifier: bool
    build: Callable[[SparkSession, str], DataFrame]


def _wait_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.wait_features(spark, data_dir).where(F.col("wait_time_mins").isNotNull())


CLAIM_REJECTION = Task("claim_rejection", "claim_id", "is_rejected", feat.CLAIM_FEATURES, True, feat.claim_features)
WAIT_TIME = Task("wait_time", "appointment_id", "wait_time_mins", feat.WAIT_FEATURES, False, _wait_rows)
NOSHOW = Task("noshow", "appointment_id", "is_noshow", feat.NOSHOW_FEATURES, True, feat.noshow_features)


@dataclass(frozen=True)
class ModelSpec:
    """A model family with its settings; ``weighted`` gives classes weights n / (2 × class count)."""

    name: str
    task: Task
    boosted: bool
    params: dict = field(default_factory=dict)
    weighted: bool = False


CLAIM_FOREST = ModelSpec("claim_forest", CLAIM_REJECTION, False, {"numTrees": 100, "maxDepth": 8}, weighted=True)
NOSHOW_FOREST = ModelSpec("noshow_forest", NOSHOW, False, {"numTrees": 100, "maxDepth": 6}, weighted=True)
NOSHOW_BOOSTED = ModelSpec("noshow_boosted", NOSHOW, True, {"maxIter": 150, "maxDepth": 4, "stepSize": 0.05})
WAIT_FOREST = ModelSpec(
    "wait_forest", WAIT_TIME, False, {"numTrees": 100, "maxDepth": 8, "featureSubsetStrategy": "all"}
)
WAIT_BOOSTED = ModelSpec("wait_boosted", WAIT_TIME, True, {"maxIter": 200, "maxDepth": 4, "stepSize": 0.05})

MODELS = [CLAIM_FOREST, WAIT_FOREST, NOSHOW_FOREST, WAIT_BOOSTED, NOSHOW_BOOSTED]


def task_rows(spark: SparkSession, data_dir: str, task: Task) -> DataFrame:
    return materialize(spark, task.build(spark, data_dir), task.name)


def class_weights(df: DataFrame, label: str) -> tuple[float, float]:
    """Weights n / (2 × class count) of the labels 0 and 1; 1 for a class without rows."""
    counts = dict(df.groupBy(F.col(label).cast("int")).count().collect())
    return tuple(sum(counts.values()) / (2 * counts[k]) if counts.get(k) else 1.0 for k in (0, 1))


def fit(spec: ModelSpec, train: DataFrame, seed: int = SEED) -> TreeModel:
    """Train ``spec`` on feature rows ``train``."""
    task, params = spec.task, spec.params
    if spec.boosted:
        return fit_boosted(train, task.features, task.label, task.classifier, params["maxIter"], params["maxDepth"], params["stepSize"])
    return fit_forest(
        train, task.key, task.features, task.label, task.classifier, params["numTrees"], params["maxDepth"],
        params.get("featureSubsetStrategy") == "all", seed, class_weights(train, task.label) if spec.weighted else None)


def predict(model: TreeModel, spec: ModelSpec, rows: DataFrame) -> DataFrame:
    """Scored rows: key, label, and probability/prediction (classifiers) or actual/predicted/residual."""
    task = spec.task
    out = rows.select(task.key, task.label, model.column(task.features).alias("_score"))
    if task.classifier:
        return out.select(
            F.col(task.key), F.col(task.label).cast("int").alias(task.label), F.col("_score").alias("probability"),
            F.when(F.col("_score") > 0.5, 1).otherwise(0).alias("prediction"),
        )
    actual = F.col(task.label).cast("double")
    return out.select(
        F.col(task.key), actual.alias("actual"), F.col("_score").alias("predicted"), (actual - F.col("_score")).alias("residual"),
    )


def split(rows: DataFrame, task: Task, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    return holdout_split(rows, task.key, HOLDOUT_SHARE, seed, task.label if task.classifier else None)


def train_and_hold_out(spark: SparkSession, data_dir: str, spec: ModelSpec, seed: int = SEED):
    """(fitted model, held-out scored rows) for one model over its task's feature table."""
    train, held = split(task_rows(spark, data_dir, spec.task), spec.task, seed)
    model = fit(spec, train, seed)
    return model, predict(model, spec, held)


def claim_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out decided claims scored by the class-weighted forest with their chance of rejection."""
    return train_and_hold_out(spark, data_dir, CLAIM_FOREST)[1]


def noshow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out appointments scored by the class-weighted forest with their chance of a no-show."""
    return train_and_hold_out(spark, data_dir, NOSHOW_FOREST)[1]


def noshow_gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out appointments scored by boosted trees with their chance of a no-show."""
    return train_and_hold_out(spark, data_dir, NOSHOW_BOOSTED)[1]


def wait_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out completed visits with actual, forest-predicted wait and residual."""
    return train_and_hold_out(spark, data_dir, WAIT_FOREST)[1]


def wait_time_gbt_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out completed visits with actual, boosted-tree-predicted wait and residual."""
    return train_and_hold_out(spark, data_dir, WAIT_BOOSTED)[1]


# ---------------------------------------------------------------- reports on trained models

def run_concurrently(jobs: list[Callable[[], object]], parallelism: int = PARALLELISM) -> list:
    """Run independent fits as concurrent Spark jobs from a few driver threads; results in order."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda job: job(), jobs))


def held_out_runs(spark: SparkSession, data_dir: str, specs: list[ModelSpec], seed: int = SEED) -> list:
    """(model, held-out scores) of each spec; each task's feature table is built once and shared."""
    tables = {}
    for spec in specs:
        if spec.task.name not in tables:
            tables[spec.task.name] = split(task_rows(spark, data_dir, spec.task), spec.task, seed)

    def job(spec):
        train, held = tables[spec.task.name]
        model = fit(spec, train, seed)
        return model, predict(model, spec, held)

    return run_concurrently([lambda spec=spec: job(spec) for spec in specs])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of every feature of the five models, ranked within each model."""
    rows = []
    for spec, (model, _) in zip(MODELS, held_out_runs(spark, data_dir, MODELS)):
        ranked = sorted(zip(spec.task.features, model.importances), key=lambda fw: (-fw[1], fw[0]))
        rows.extend((spec.name, f, float(w), i + 1) for i, (f, w) in enumerate(ranked))
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def classifier_metrics(scored: DataFrame, label: str) -> DataFrame:
    """Long rows (metric, value): accuracy, precision, recall and F1 of class 1, and ROC area."""
    y, p = F.col(label) == 1, F.col("prediction") == 1
    c = scored.agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count(F.lit(1)).alias("n"),
    )
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    area = roc_curve(scored, label, "probability").select(F.max("auc")).scalar()
    m = c.select(
        _safe_ratio(F.col("n") - F.col("fp") - F.col("fn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
        F.coalesce(area, F.lit(0.0)).cast("double").alias("auc"),
    )
    return _long(m, ["accuracy", "precision", "recall", "f1", "auc"])


def r_squared() -> Column:
    """R² of ``actual`` against ``residual`` as one aggregate: 1 − SSR / (n × population variance)."""
    ssr = F.sum(F.col("residual") * F.col("residual"))
    sst = F.count(F.lit(1)) * F.var_pop("actual")
    return F.lit(1.0) - F.try_divide(ssr, F.when(sst != 0, sst))


def regressor_metrics(scored: DataFrame) -> DataFrame:
    """Long rows (metric, value): mae, rmse and r2 of actual against predicted."""
    m = scored.agg(
        F.avg(F.abs("residual")).alias("mae"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        r_squared().alias("r2"),
    )
    return _long(m, ["mae", "rmse", "r2"])


def _long(wide: DataFrame, metrics: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    return wide.selectExpr(f"stack({len(metrics)}, {pairs}) AS (metric, value)")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the five models in one long table (model, metric, value)."""
    frames = []
    for spec, (_, scored) in zip(MODELS, held_out_runs(spark, data_dir, MODELS)):
        scored = materialize(spark, scored, f"scores_{spec.name}")
        metrics = classifier_metrics(scored, spec.task.label) if spec.task.classifier else regressor_metrics(scored)
        frames.append(metrics.select(F.lit(spec.name).alias("model"), "metric", "value"))
    return reduce(DataFrame.unionByName, frames)


# Bins of the residual histogram of each regressor.
RESIDUAL_BINS = {WAIT_FOREST.name: 30, WAIT_BOOSTED.name: 35}


def classifier_series(scored: DataFrame, label: str) -> DataFrame:
    """Confusion matrix and ROC points of a classifier's scored rows.

    ``confusion``: ``x`` is the label, ``y`` the prediction. ``roc``: from (0, 0),
    one point per distinct probability, highest first; ``x`` and ``y`` are the
    shares of the 0 and 1 rows at or above it (0 for a label without rows).
    """
    confusion = confusion_matrix(scored, label, "prediction").select(
        F.lit("confusion").alias("series"), (2 * F.col("actual") + F.col("predicted") + 1).cast("long").alias("point"),
        F.col("actual").cast("double").alias("x"), F.col("predicted").cast("double").alias("y"), "count",
    )
    start = scored.sparkSession.range(1).select(
        F.lit("roc").alias("series"), F.lit(1).cast("long").alias("point"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"),
        F.lit(0).cast("long").alias("count"),
    )
    roc = cumulative_counts(scored, label, "probability").select(
        F.lit("roc").alias("series"), (F.col("position") + 1).alias("point"),
        _safe_ratio(F.col("fp"), F.col("negatives")).alias("x"), _safe_ratio(F.col("tp"), F.col("positives")).alias("y"),
        (F.col("tp") + F.col("fp")).alias("count"),
    )
    return confusion.unionByName(start).unionByName(roc)


def regressor_series(scored: DataFrame, bins: int) -> DataFrame:
    """Histogram of a regressor's residuals: ``x`` and ``y`` are the bounds of each bin."""
    return equal_width_histogram(scored, "residual", bins).select(
        F.lit("residuals").alias("series"), F.col("bin").cast("long").alias("point"), F.col("lower").alias("x"),
        F.col("upper").alias("y"), "count",
    )


def model_evaluation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points behind the evaluation charts of the five models, from their held-out rows."""
    frames = []
    for spec, (_, scored) in zip(MODELS, held_out_runs(spark, data_dir, MODELS)):
        scored = materialize(spark, scored, f"scores_{spec.name}")
        series = (classifier_series(scored, spec.task.label) if spec.task.classifier
                  else regressor_series(scored, RESIDUAL_BINS[spec.name]))
        frames.append(series.select(F.lit(spec.name).alias("model"), "series", "point", "x", "y", "count"))
    return reduce(DataFrame.unionByName, frames)


def score_column(probability: Column, cut: float, name: str) -> Column:
    return F.when(probability > cut, 1).otherwise(0).alias(name)
