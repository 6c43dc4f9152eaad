"""Building blocks shared by the report plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPLETED = "Completed"
NO_SHOW = "No-Show"
CANCELLED = "Cancelled"
APPROVED = "Approved"
REJECTED = "Rejected"
PENDING = "Pending"
UNDER_REVIEW = "Under Review"


def visits_once(appointments: DataFrame) -> DataFrame:
    """Appointments with re-sent copies removed: one row per appointment_id.

    Rows sharing an appointment_id are exact copies, so a distinct over the
    selected columns keeps one row per id. It plans as a hash aggregate with a
    map-side combine; keeping the first row per id would need a sort on both
    sides of the shuffle, since text columns cannot sit in a hash buffer.
    """
    return appointments.distinct()


def updates_once(claim_updates: DataFrame) -> DataFrame:
    """Claim status updates with repeated deliveries removed: one row per update_id.

    Repeated deliveries are exact copies, so a distinct (a hash aggregate)
    keeps one row per update_id.
    """
    return claim_updates.distinct()


def status_is(column: str, value: str):
    """Exact, case- and space-sensitive status comparison; null is never equal."""
    return F.coalesce(F.col(column) == value, F.lit(False))
