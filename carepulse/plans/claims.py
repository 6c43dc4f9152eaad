"""Insurance claim reports: headline figures, status breakdowns, top rejection
reasons, insurer performance and processing-day histograms.

Statuses are compared exactly as stored; other spellings form their own
groups where a report groups by status and count nowhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import band, count_where, pct, round_money
from carepulse.operators.aggregates import count_share, equal_width_histogram, top_k
from carepulse.operators.joins import broadcast_if_small, join_dimension
from carepulse.plans.common import APPROVED, PENDING, REJECTED, UNDER_REVIEW, status_is, updates_once
from carepulse.sources.tables import Tables


def claim_kpis_of(claims: DataFrame) -> DataFrame:
    """Claims by status, rejection rate, mean approval days, claimed and approved totals."""
    k = claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_where(status_is("claim_status", APPROVED)).alias("approved"),
        count_where(status_is("claim_status", REJECTED)).alias("rejected"),
        count_where(status_is("claim_status", PENDING)).alias("pending"),
        count_where(status_is("claim_status", UNDER_REVIEW)).alias("under_review"),
        F.round(
            F.avg(F.when(status_is("claim_status", APPROVED), F.col("processing_days"))), 1
        ).alias("avg_approval_days"),
        F.sum("claim_amount").alias("_claimed"),
        F.sum("approved_amount").alias("_approved"),
    )
    return k.select(
        "total_claims",
        "approved",
        "rejected",
        "pending",
        "under_review",
        F.round(pct("rejected", "total_claims"), 2).alias("rejection_rate"),
        F.floor(pct("approved", "total_claims")).cast("long").alias("approved_pct"),
        "avg_approval_days",
        round_money("_claimed").alias("total_claimed"),
        round_money("_approved").alias("total_approved"),
    )


def claim_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_kpis_of(Tables(spark, data_dir).insurance_claims)


CLAIM_KPIS_SQL = """
WITH k AS (
  SELECT count(*) AS total_claims,
         count(*) FILTER (WHERE claim_status = 'Approved') AS approved,
         count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE claim_status = 'Pending') AS pending,
         count(*) FILTER (WHERE claim_status = 'Under Review') AS under_review,
         avg(processing_days) FILTER (WHERE claim_status = 'Approved') AS d,
         sum(claim_amount) AS c, sum(approved_amount) AS a
  FROM insurance_claims)
SELECT total_claims, approved, rejected, pending, under_review,
       round((100.0 * rejected / nullif(total_claims, 0))::DECIMAL(38,10), 2)::DOUBLE AS rejection_rate,
       floor(100.0 * approved / nullif(total_claims, 0))::BIGINT AS approved_pct,
       round(d::DECIMAL(38,10), 1)::DOUBLE AS avg_approval_days,
       round(c, 2)::DOUBLE AS total_claimed, round(a, 2)::DOUBLE AS total_approved
FROM k
"""


def claim_status_share_of(claims: DataFrame) -> DataFrame:
    """Claims per status as stored and each status's percent of all claims."""
    return count_share(claims.select("claim_status"), "claim_status", "claims")


def claim_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_status_share_of(Tables(spark, data_dir).insurance_claims)


CLAIM_STATUS_SHARE_SQL = """
SELECT claim_status, count(*) AS claims,
       100.0 * count(*) / (SELECT count(*) FROM insurance_claims) AS share_pct
FROM insurance_claims GROUP BY claim_status
"""


def claim_status_days_of(claims: DataFrame) -> DataFrame:
    """Claims and mean processing days per status as stored."""
    return claims.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.round(F.avg("processing_days"), 1).alias("avg_days"),
    )


def claim_status_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_status_days_of(Tables(spark, data_dir).insurance_claims)


CLAIM_STATUS_DAYS_SQL = """
SELECT claim_status, count(*) AS claims,
       round(avg(processing_days)::DECIMAL(38,10), 1)::DOUBLE AS avg_days
FROM insurance_claims GROUP BY claim_status
"""


def top_rejection_reasons_of(claims: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent rejection codes of rejected claims with one reason text each."""
    rejected = claims.where(status_is("claim_status", REJECTED))
    top = top_k(
        rejected,
        "rejection_code",
        k,
        count_name="cnt",
        extra=[F.min("rejection_reason").alias("rejection_reason")],
    )
    return top.select(
        F.col("rank").cast("int"), "rejection_code", "rejection_reason", "cnt"
    )


def top_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rejection_reasons_of(Tables(spark, data_dir).insurance_claims)


def top_rejection_reason_texts_of(claims: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent rejection reason texts, exactly as stored."""
    rejected = claims.where(
        status_is("claim_status", REJECTED) & F.col("rejection_reason").isNotNull()
    )
    top = top_k(rejected, "rejection_reason", k, count_name="claims")
    return top.select(F.col("rank").cast("int"), "rejection_reason", "claims")


def top_rejection_reason_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rejection_reason_texts_of(Tables(spark, data_dir).insurance_claims)


TOP_REJECTION_REASON_TEXTS_SQL = """
WITH g AS (SELECT rejection_reason, count(*) AS claims FROM insurance_claims
           WHERE claim_status = 'Rejected' AND rejection_reason IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY claims DESC, rejection_reason::BLOB)::INTEGER AS rank,
         rejection_reason, claims FROM g)
WHERE rank <= 10
"""


def _claims_with_insurer(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    return join_dimension(
        claims.select("insurer_id", "claim_status", "processing_days"),
        insurers.select("insurer_id", "insurer_name", "insurer_type"),
        "insurer_id",
    )


def insurer_performance_of(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Insurers ranked by rejected share (rounded, descending; ties by id)."""
    j = _claims_with_insurer(claims, insurers)
    g = j.groupBy("insurer_id", "insurer_name", "insurer_type").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(status_is("claim_status", REJECTED)).alias("_rej"),
        F.round(
            F.avg(F.when(status_is("claim_status", APPROVED), F.col("processing_days"))), 1
        ).alias("avg_days"),
    )
    g = g.withColumn("rej_rate", F.round(pct("_rej", "claims"), 1))
    # One row per known insurer: the ranking window sees a dimension-sized input.
    rank = F.row_number().over(Window.orderBy(F.col("rej_rate").desc(), F.col("insurer_id")))
    return g.select(
        rank.alias("rank"), "insurer_id", "insurer_name", "insurer_type", "claims", "rej_rate", "avg_days"
    )


def insurer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return insurer_performance_of(t.insurance_claims, t.insurers)


INSURER_PERFORMANCE_SQL = """
WITH g AS (
  SELECT i.insurer_id, i.insurer_name, i.insurer_type, count(*) AS claims,
         round((100.0 * count(*) FILTER (WHERE claim_status = 'Rejected') / count(*))::DECIMAL(38,10), 1)::DOUBLE AS rej_rate,
         round((avg(processing_days) FILTER (WHERE claim_status = 'Approved'))::DECIMAL(38,10), 1)::DOUBLE AS avg_days
  FROM insurance_claims c JOIN insurers i ON c.insurer_id = i.insurer_id
  GROUP BY i.insurer_id, i.insurer_name, i.insurer_type)
SELECT row_number() OVER (ORDER BY rej_rate DESC, insurer_id)::INTEGER AS rank,
       insurer_id, insurer_name, insurer_type, claims, rej_rate, avg_days FROM g
"""


def rejection_rate_by_insurer_of(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Rejected percent per insurer, banded (>20, >12), with the plain mean over insurers."""
    j = _claims_with_insurer(claims, insurers)
    g = j.groupBy("insurer_id", "insurer_name").agg(
        F.count(F.lit(1)).alias("claims"),
        count_where(status_is("claim_status", REJECTED)).alias("rejected"),
    )
    g = g.withColumn("rej_pct", pct("rejected", "claims"))
    return g.select(
        "insurer_id",
        "insurer_name",
        "claims",
        "rejected",
        "rej_pct",
        band("rej_pct", 20, 12).alias("band"),
        g.select(F.avg("rej_pct")).scalar().alias("avg_rej_pct"),
    )


def rejection_rate_by_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rejection_rate_by_insurer_of(t.insurance_claims, t.insurers)


REJECTION_RATE_BY_INSURER_SQL = """
WITH g AS (
  SELECT i.insurer_id, i.insurer_name, count(*) AS claims,
         count(*) FILTER (WHERE claim_status = 'Rejected') AS rejected,
         100.0 * count(*) FILTER (WHERE claim_status = 'Rejected') / count(*) AS rej_pct
  FROM insurance_claims c JOIN insurers i ON c.insurer_id = i.insurer_id
  GROUP BY i.insurer_id, i.insurer_name)
SELECT *, CASE WHEN rej_pct > 20 THEN 'high' WHEN rej_pct > 12 THEN 'medium' ELSE 'low' END AS band,
       (SELECT avg(rej_pct) FROM g) AS avg_rej_pct
FROM g
"""


def processing_days_histogram_of(
    claims: DataFrame, insurers: DataFrame, bins: int = 20
) -> DataFrame:
    """Equal-width histograms of processing days, approved and rejected claims separately."""
    known = claims.join(
        broadcast_if_small(insurers.select("insurer_id")), "insurer_id", "left_semi"
    )
    decided = known.where(
        F.col("claim_status").isin(APPROVED, REJECTED) & F.col("processing_days").isNotNull()
    ).select("claim_status", "processing_days")
    return equal_width_histogram(decided, "processing_days", bins, group="claim_status")


def processing_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return processing_days_histogram_of(t.insurance_claims, t.insurers)


def _status_histogram_sql(status: str) -> str:
    from carepulse.plans.visits import histogram_sql

    inner = histogram_sql(
        "SELECT processing_days AS v FROM insurance_claims c "
        "WHERE c.insurer_id IN (SELECT insurer_id FROM insurers) "
        f"AND claim_status = '{status}' AND processing_days IS NOT NULL",
        20,
    )
    return f"SELECT '{status}' AS claim_status, * FROM ({inner})"


PROCESSING_DAYS_HISTOGRAM_SQL = (
    _status_histogram_sql("Approved") + " UNION ALL " + _status_histogram_sql("Rejected")
)


TOP_REJECTION_REASONS_SQL = """
WITH g AS (SELECT rejection_code, count(*) AS cnt, min(rejection_reason) AS rejection_reason
           FROM insurance_claims WHERE claim_status = 'Rejected' GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, rejection_code ASC NULLS LAST)::INTEGER AS rank,
         rejection_code, rejection_reason, cnt FROM g)
WHERE rank <= 5
"""


# ---------------------------------------------------------------- settlement lag

# Days from approval to settlement that the claim timeline allows.
SETTLEMENT_MIN_DAYS = 2
SETTLEMENT_MAX_DAYS = 7


def claim_settlement_lag_of(claims: DataFrame, insurers: DataFrame) -> DataFrame:
    """Days from approval to settlement of approved claims, per known insurer.

    Claims count, mean, exact median and largest lag, and the claims settled
    outside the allowed 2-7 day window. The exact median keeps a value ->
    count map per group, whose size follows the few distinct lags, not the
    number of claims, so a dominant insurer does not weigh on one task.
    """
    lag = F.datediff(F.col("settlement_date"), F.col("approval_date"))
    settled = claims.where(
        status_is("claim_status", APPROVED)
        & F.col("approval_date").isNotNull()
        & F.col("settlement_date").isNotNull()
    ).select("insurer_id", lag.alias("lag_days"))
    per_insurer = settled.groupBy("insurer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.median("lag_days").cast("double").alias("median_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        count_where(
            (F.col("lag_days") < SETTLEMENT_MIN_DAYS) | (F.col("lag_days") > SETTLEMENT_MAX_DAYS)
        ).alias("outside_window"),
    )
    named = join_dimension(per_insurer, insurers.select("insurer_id", "insurer_name"), "insurer_id")
    return named.select(
        "insurer_id", "insurer_name", "claims", "avg_lag_days", "median_lag_days", "max_lag_days",
        "outside_window",
    )


def claim_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return claim_settlement_lag_of(t.insurance_claims, t.insurers)


CLAIM_SETTLEMENT_LAG_SQL = """
WITH s AS (
  SELECT insurer_id, (settlement_date - approval_date) AS lag_days
  FROM insurance_claims
  WHERE claim_status = 'Approved' AND approval_date IS NOT NULL AND settlement_date IS NOT NULL),
g AS (SELECT insurer_id, count(*) AS claims, avg(lag_days) AS avg_lag_days,
             median(lag_days)::DOUBLE AS median_lag_days, max(lag_days)::INTEGER AS max_lag_days,
             count(*) FILTER (WHERE lag_days < 2 OR lag_days > 7) AS outside_window
      FROM s GROUP BY insurer_id)
SELECT g.insurer_id, i.insurer_name, g.claims, g.avg_lag_days, g.median_lag_days, g.max_lag_days,
       g.outside_window
FROM g JOIN insurers i ON g.insurer_id = i.insurer_id
"""


# ---------------------------------------------------------------- status feed latency

# An update that arrives more than this many hours after it happened counts as late.
LATE_AFTER_HOURS = 24


def claim_update_latency_of(claim_updates: DataFrame) -> DataFrame:
    """Per calendar day of ``updated_at``: updates, mean and largest arrival delay, late updates.

    Repeated deliveries of one update count once. The delay is
    ``received_at - updated_at`` in hours; one grouped pass over the feed.
    """
    u = updates_once(claim_updates.select("update_id", "updated_at", "received_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("updated_at")) / 3.6e9
    d = u.where(F.col("updated_at").isNotNull() & F.col("received_at").isNotNull()).select(
        F.to_date("updated_at").alias("update_date"), delay.alias("delay_hours")
    )
    g = d.groupBy("update_date").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg("delay_hours").alias("avg_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
        count_where(F.col("delay_hours") > LATE_AFTER_HOURS).alias("late_updates"),
    )
    return g.withColumn("late_pct", pct("late_updates", "updates"))


def claim_update_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_update_latency_of(Tables(spark, data_dir).claim_updates)


CLAIM_UPDATE_LATENCY_SQL = """
WITH u AS (SELECT DISTINCT update_id, updated_at, received_at FROM claim_updates
           WHERE updated_at IS NOT NULL AND received_at IS NOT NULL),
d AS (SELECT CAST(updated_at AS DATE) AS update_date,
             (epoch_us(received_at) - epoch_us(updated_at)) / 3.6e9 AS delay_hours FROM u)
SELECT update_date, count(*) AS updates, avg(delay_hours) AS avg_delay_hours, max(delay_hours) AS max_delay_hours,
       count(*) FILTER (WHERE delay_hours > 24) AS late_updates,
       100.0 * count(*) FILTER (WHERE delay_hours > 24) / count(*) AS late_pct
FROM d GROUP BY update_date
"""
