"""Patients registered twice, found although names, phones and ages differ slightly.

Only registrations that agree on a key of name and phone are compared. The
keys see through capitals, a lost last letter and rearranged digits. Each
compared pair is weighed by its other traits: agreement on a rare blood group
says more than on a common one. How often traits agree by chance follows from
all registrations; how often they agree for one person is estimated from the
compared pairs by expectation-maximisation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.sources.sinks import materialize

TRAITS = ["gender", "blood_group", "insurer_id", "city", "age"]
AGE_GAP = 1
MATCH_CUT = 0.5
ROUNDS = 50


def blocking_keys(name: Column, phone: Column) -> Column:
    """A name with the phone's digits in any order, and the phone with the name, also without its last letter.

    Null without a phone number.
    """
    name = F.upper(F.regexp_replace(F.trim(F.coalesce(name, F.lit(""))), r"\s+", " "))
    phone = F.regexp_replace(phone, "[^0-9]", "")
    digits = F.array_join(F.array_sort(F.split(phone, "")), "")
    keys = F.array(
        F.concat_ws(" ", F.lit("digits"), digits, name), F.concat_ws(" ", F.lit("phone"), phone, name),
        F.concat_ws(" ", F.lit("phone"), phone, F.regexp_replace(name, ".$", "")))
    return F.when(F.length(phone) > 0, F.array_distinct(keys))


def agreement(trait: str) -> Column:
    """1 if two registrations agree on a trait, 0 if not, null if one lacks it."""
    a, b = F.col(f"a.{trait}"), F.col(f"b.{trait}")
    return ((F.abs(a - b) <= AGE_GAP) if trait == "age" else a == b).cast("int").alias(trait)


def chance_agreement(patients: DataFrame) -> dict[str, float]:
    """How often two arbitrary registrations agree on each trait."""
    chances = {}
    for trait in TRAITS:
        counts = patients.where(F.col(trait).isNotNull()).groupBy(F.col(trait).alias("value")).agg(F.count("*").cast("double").alias("n"))
        share = counts.agg(F.sum(F.col("n") * F.col("n")) / (F.sum("n") * F.sum("n"))).first()[0] or 0.5
        chances[trait] = min(share * (2 * AGE_GAP + 1 if trait == "age" else 1), 0.99)
    return chances


def estimate_weights(patterns: list[tuple[tuple, int]], chance: dict[str, float]) -> tuple[float, dict[str, float]]:
    """Share of true pairs, and how often those agree on each trait, from counts of agreement patterns."""
    share, agree = 0.5, dict.fromkeys(TRAITS, 0.9)
    total = sum(n for _, n in patterns)
    for _ in range(ROUNDS if total else 0):
        true = [(p, n, n * match_chance(p, share, agree, chance)) for p, n in patterns]
        share = min(max(sum(t for *_, t in true) / total, 1e-6), 1 - 1e-6)
        for k, trait in enumerate(TRAITS):
            known = sum(t for p, _, t in true if p[k] is not None)
            hits = sum(t for p, _, t in true if p[k] == 1)
            agree[trait] = min(max((hits + 1) / (known + 2), 0.01), 0.999)
    return share, agree


def match_chance(pattern: tuple, share: float, agree: dict[str, float], chance: dict[str, float]) -> float:
    """Chance that a pair with these agreements is one person."""
    odds = math.log(share / (1 - share))
    for trait, same in zip(TRAITS, pattern, strict=True):
        if same is not None:
            m, u = agree[trait], chance[trait]
            odds += math.log(m / u) if same else math.log((1 - m) / (1 - u))
    return 1 / (1 + math.exp(-odds))


def duplicate_registrations(patients: DataFrame) -> DataFrame:
    """Pairs of registrations taken for one person: ``id_low``, ``id_high`` and ``match_score`` in [0, 1].

    Registrations without a phone number are never compared. The traits'
    agreement patterns are few, so their counts are what the driver sees.
    """
    spark = patients.sparkSession
    keys = blocking_keys(F.col("patient_name"), F.col("phone"))
    rows = materialize(spark, patients.select("patient_id", *TRAITS, F.explode(keys).alias("key")), "registrations")
    pairs = rows.alias("a").join(rows.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.patient_id") < F.col("b.patient_id")))
    compared = materialize(spark, pairs.select(
        F.col("a.patient_id").alias("id_low"), F.col("b.patient_id").alias("id_high"), *map(agreement, TRAITS)).distinct(), "compared")
    patterns = [(tuple(r[:-1]), r[-1]) for r in compared.groupBy(*TRAITS).count().collect()]
    chance = chance_agreement(patients)
    share, agree = estimate_weights(patterns, chance)
    scores = spark.createDataFrame(
        [(*p, match_chance(p, share, agree, chance)) for p, _ in patterns], ", ".join(f"_{t} int" for t in TRAITS) + ", match_score double")
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    return compared.join(F.broadcast(scores), same).where(F.col("match_score") >= MATCH_CUT).select("id_low", "id_high", "match_score")
