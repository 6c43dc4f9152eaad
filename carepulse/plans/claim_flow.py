"""Claims over time and money: the daily backlog, reopened claims and the reconciliation of insured amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.joins import join_dimension
from carepulse.plans.common import APPROVED, PENDING, REJECTED, UNDER_REVIEW, status_is
from carepulse.sources.tables import Tables

TOTAL = "decimal(28,2)"


def _money(c: Column | str) -> Column:
    """An amount wide enough to sum, 0 when missing."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)).cast(TOTAL)


# ---------------------------------------------------------------- backlog

BACKLOG_STATUSES = {"pending": PENDING, "under_review": UNDER_REVIEW, "approved": APPROVED, "rejected": REJECTED}


def daily_backlog(updates: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims in each status, and the amount still open, at the end of every calendar day.

    Each claim's day is reduced to its last status inside the tasks. What a
    claim adds to a day is the difference from its status before, so the days
    are running totals of those differences: no claim is repeated for the days
    on which nothing happened. Only the list of days, a few hundred a year, is
    ordered as a whole. Updates without a time are left out.
    """
    days = updates.where(F.col("updated_at").isNotNull()).groupBy(
        "claim_id", F.to_date("updated_at").alias("day")
    ).agg(F.max_by("claim_status", F.struct("updated_at", "update_id")).alias("now"))
    steps = days.withColumn("before", F.lag("now").over(Window.partitionBy("claim_id").orderBy("day")))

    def moved(*statuses: str) -> Column:
        def among(c: str) -> Column:
            return F.coalesce(F.col(c).isin(*statuses), F.lit(False)).cast("int")
        return among("now") - among("before")

    amounts = claims.select("claim_id", "claim_amount")
    changes = steps.join(amounts, "claim_id", "left").groupBy("day").agg(
        *[F.sum(moved(status)).alias(name) for name, status in BACKLOG_STATUSES.items()],
        F.sum(_money("claim_amount") * moved(PENDING, UNDER_REVIEW)).alias("open_amount"),
    )
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(
        F.col("first").isNotNull()
    ).select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(changes, "day", "left").select(
        "day",
        *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in BACKLOG_STATUSES],
        _money(F.sum("open_amount").over(so_far)).alias("open_amount"),
    )


def claim_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_backlog(t.claim_updates, t.insurance_claims)


CLAIM_BACKLOG_DAILY_SQL = """
WITH u AS (SELECT DISTINCT update_id, claim_id, claim_status, updated_at FROM claim_updates),
days AS (SELECT unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE AS day FROM u),
spans AS (
  SELECT claim_id, claim_status, updated_at::DATE AS since,
         coalesce((lead(updated_at) OVER (PARTITION BY claim_id ORDER BY updated_at, update_id))::DATE, '9999-01-01') AS until
  FROM u)
SELECT day,
  count(*) FILTER (WHERE s.claim_status = 'Pending') AS pending,
  count(*) FILTER (WHERE s.claim_status = 'Under Review') AS under_review,
  count(*) FILTER (WHERE s.claim_status = 'Approved') AS approved,
  count(*) FILTER (WHERE s.claim_status = 'Rejected') AS rejected,
  coalesce(sum(claim_amount) FILTER (WHERE s.claim_status IN ('Pending', 'Under Review')), 0) AS open_amount
FROM days LEFT JOIN spans s ON s.since <= day AND s.until > day
LEFT JOIN insurance_claims c ON c.claim_id = s.claim_id
GROUP BY day
"""


# ---------------------------------------------------------------- reopened claims

def reopened_claims(case_log: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims put back under review right after a decision, with all their statuses in order.

    One shuffle brings a claim's steps together; a set drops repeated
    deliveries of a step. Only reopened claims go on to the insurers' totals.
    """
    chains = case_log.groupBy("claim_id").agg(
        F.sort_array(F.collect_set(F.struct("changed_at", "step_id", "claim_status"))).alias("steps")
    ).select("claim_id", F.col("steps.claim_status").alias("chain"))
    reopened = F.zip_with(
        "chain", F.slice("chain", F.lit(2), F.size("chain")),
        lambda before, now: before.isin(APPROVED, REJECTED) & (now == UNDER_REVIEW),
    )
    found = chains.withColumn("reversals", F.size(F.filter(reopened, lambda hit: hit)).cast("long")).where("reversals > 0")
    found = found.join(claims.select("claim_id", "insurer_id"), "claim_id", "left")
    totals = found.groupBy(F.col("insurer_id").alias("_insurer")).agg(F.sum("reversals").alias("insurer_reversals"))
    # One row per insurer at most, as many as the insurers of the claims: small beside the claims.
    return found.join(totals, F.col("insurer_id").eqNullSafe(F.col("_insurer"))).select(
        "claim_id", "insurer_id", "chain", "reversals", "insurer_reversals"
    )


def claim_resubmission_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reopened_claims(t.claim_case_log, t.insurance_claims)


CLAIM_RESUBMISSION_CHAIN_SQL = """
WITH s AS (SELECT DISTINCT * FROM claim_case_log),
o AS (SELECT *, lag(claim_status) OVER (PARTITION BY claim_id ORDER BY changed_at, step_id) AS before FROM s),
r AS (
  SELECT claim_id, list(claim_status ORDER BY changed_at, step_id) AS chain,
         count(*) FILTER (WHERE claim_status = 'Under Review' AND before IN ('Approved', 'Rejected')) AS reversals
  FROM o GROUP BY claim_id)
SELECT r.claim_id, insurer_id, chain, reversals,
       (sum(reversals) OVER (PARTITION BY insurer_id))::BIGINT AS insurer_reversals
FROM r LEFT JOIN insurance_claims c ON c.claim_id = r.claim_id WHERE reversals > 0
"""


# ---------------------------------------------------------------- reconciliation

MONEY_PARTS = ["claimed", "approved", "cut", "rejected", "still_open"]


def reconcile_insured_money(
    claims: DataFrame, billing: DataFrame, patients: DataFrame, insurers: DataFrame
) -> DataFrame:
    """What became of the insured money, per insurer: claimed amounts by outcome, and bills never claimed.

    A visit counts as never claimed when none of its bills has a claim; its
    last bill then stands for it. Such bills are summed per patient before the
    patients' insurers are looked up, so a patient with very many bills is one row.
    """
    amount, granted = _money("claim_amount"), _money("approved_amount")
    approved, rejected = status_is("claim_status", APPROVED), status_is("claim_status", REJECTED)

    def total(c: Column, name: str) -> Column:
        return F.sum(c).cast(TOTAL).alias(name)

    by_claim = claims.groupBy("insurer_id").agg(
        total(amount, "claimed"),
        total(F.when(approved, granted).otherwise(0), "approved"),
        total(F.when(approved, amount - granted).otherwise(0), "cut"),
        total(F.when(rejected, amount).otherwise(0), "rejected"),
        total(F.when(approved | rejected, 0).otherwise(amount), "still_open"),
        F.lit(0).cast("long").alias("unclaimed_bills"), F.lit(0).cast(TOTAL).alias("unclaimed"),
    )
    claimed_bills = claims.select("bill_id", F.lit(True).alias("has_claim")).distinct()
    last_bills = billing.select("bill_id", "appointment_id", "patient_id", "insured_amount").join(
        claimed_bills, "bill_id", "left"
    ).groupBy("appointment_id").agg(
        F.max_by(F.struct("patient_id", "insured_amount"), "bill_id").alias("bill"),
        F.count("has_claim").alias("claims"),
    )
    unclaimed = last_bills.where("claims = 0 AND bill.insured_amount > 0").groupBy("bill.patient_id").agg(
        F.count(F.lit(1)).alias("unclaimed_bills"), F.sum(_money("bill.insured_amount")).alias("unclaimed")
    )
    by_bill = unclaimed.join(patients.select("patient_id", "insurer_id"), "patient_id", "left").select(
        "insurer_id", *[F.lit(0).cast(TOTAL).alias(c) for c in MONEY_PARTS], "unclaimed_bills", "unclaimed"
    )
    both = by_claim.unionByName(by_bill).groupBy("insurer_id").agg(
        *[total(F.col(c), c) for c in MONEY_PARTS],
        F.sum("unclaimed_bills").alias("unclaimed_bills"), total(F.col("unclaimed"), "unclaimed"),
    )
    named = join_dimension(both, insurers.select("insurer_id", "insurer_name"), "insurer_id", "left")
    return named.select("insurer_id", "insurer_name", *MONEY_PARTS, "unclaimed_bills", "unclaimed")


def insured_money_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reconcile_insured_money(t.insurance_claims, t.billing, t.patients, t.insurers)


INSURED_MONEY_RECONCILIATION_SQL = """
WITH c AS (SELECT insurer_id, claim_status AS s, coalesce(claim_amount, 0) AS a, coalesce(approved_amount, 0) AS g
           FROM insurance_claims),
p1 AS (
  SELECT insurer_id, sum(a) AS claimed, coalesce(sum(g) FILTER (WHERE s = 'Approved'), 0) AS approved,
         coalesce(sum(a - g) FILTER (WHERE s = 'Approved'), 0) AS cut,
         coalesce(sum(a) FILTER (WHERE s = 'Rejected'), 0) AS rejected,
         coalesce(sum(a) FILTER (WHERE s IS NULL OR s NOT IN ('Approved', 'Rejected')), 0) AS still_open
  FROM c GROUP BY insurer_id),
b AS (
  SELECT * FROM billing x
  WHERE NOT EXISTS (SELECT 1 FROM billing y JOIN insurance_claims i ON i.bill_id = y.bill_id
                    WHERE y.appointment_id = x.appointment_id)
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY bill_id DESC) = 1),
p2 AS (
  SELECT p.insurer_id, count(*) AS unclaimed_bills, sum(insured_amount) AS unclaimed
  FROM b LEFT JOIN patients p ON p.patient_id = b.patient_id WHERE insured_amount > 0 GROUP BY p.insurer_id),
k AS (SELECT insurer_id FROM p1 UNION SELECT insurer_id FROM p2)
SELECT k.insurer_id, n.insurer_name, coalesce(claimed, 0) AS claimed, coalesce(approved, 0) AS approved,
       coalesce(cut, 0) AS cut, coalesce(rejected, 0) AS rejected, coalesce(still_open, 0) AS still_open,
       coalesce(unclaimed_bills, 0) AS unclaimed_bills, coalesce(unclaimed, 0) AS unclaimed
FROM k LEFT JOIN p1 ON p1.insurer_id IS NOT DISTINCT FROM k.insurer_id
LEFT JOIN p2 ON p2.insurer_id IS NOT DISTINCT FROM k.insurer_id
LEFT JOIN insurers n ON n.insurer_id = k.insurer_id
"""
