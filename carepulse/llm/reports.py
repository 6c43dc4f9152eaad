"""Queries over the tables of a corpus folder; each returns one row per document unless it says otherwise."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import (
    decontamination, fingerprints, hmm, jaccard_join, periodic_runs, personal_data, quality, repeats, secret_scan, token_counts,
    tokenization, toxicity,
)
from carepulse.session import work_dir

TOKEN_LIMIT = 4096


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def fold(id_col: str, folds: int):
    """A fixed fold number of each id, from a checksum of its decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one id in five is held out from learning."""
    ratings = read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity.toxicity_scores(read(spark, data_dir, "documents"), ratings)
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), *toxicity.FEATURES)


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        digest(secret_scan.span_text(F.col("base"))).alias("base_sha256"),
        secret_scan.span_text(F.sort_array(F.concat("base", "added"))).alias("spans"))


def token_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = tokenization.encode_documents(read(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        digest(F.col("ids")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and of an edited version, and how alike they are."""
    prints = fingerprints.fingerprint_edits(read(spark, data_dir, "documents"))
    return prints.select(
        "doc_id", "n_chars", digest(F.col("edited_text")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Grades of rated documents: 0 junk, 1 good but toxic, 2 good and clean."""
    good, toxic = F.col("quality"), F.col("toxic")
    return labels.select("doc_id", F.when(good == 0, 0).when((good == 1) & (toxic == 1), 1).when(good == 1, 2).alias("grade"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, the chance to be better than junk, and the choice made by it.

    One id in five is held out from learning.
    """
    docs = read(spark, data_dir, "documents")
    grades = graded_labels(read(spark, data_dir, "labels")).where(fold("doc_id", 5) != 0)
    graded = quality.grade_documents(docs, quality.fit_grades(docs, grades))
    return graded.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "expected_grade", F.get("above", F.lit(0)).alias("usable"),
        F.get("above", F.lit(1)).alias("clean"), (F.get("above", F.lit(0)) >= 0.5).alias("selected"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by strict format, a digest of those spans, and all spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{personal_data.KINDS[k]}") for k in range(personal_data.STRICT)]
    joined = lambda spans: secret_scan.span_text(spans, personal_data.KINDS)
    return found.select(
        "doc_id", *counts, digest(joined(F.col("base"))).alias("base_sha256"),
        joined(F.sort_array(F.concat("base", "added"))).alias("spans"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of each document under a hidden Markov model and under word counts; one id in seven is held out."""
    held_out = fold("doc_id", 7) == 2
    scores = hmm.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return jaccard_join.similar_components(read(spark, data_dir, "documents"), size=3, percent=90)


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document left after strings of 100 bytes that occur earlier are removed."""
    cleaned = repeats.remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        digest(F.col("kept")).alias("kept_sha256"))


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the usual context of 4,096 tokens.

    Reports that name the same lasting ``cache_dir`` encode only texts that are new to it. Without one, every distinct
    text is encoded.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    cache = cache_dir or work_dir(spark, "token_counts")
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"), path, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def collapsed_report(docs: DataFrame) -> DataFrame:
    """Repeating runs of words of each document: their number, the one with most repeats, and digests.

    The digests cover the list of all runs, and the text with each run cut to one period.
    """
    found = periodic_runs.collapse_runs(docs)
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    first = F.get("runs", F.lit(0))
    best = F.aggregate("runs", first, lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"))
