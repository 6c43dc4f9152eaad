"""Clock-time and calendar column functions.

Clock texts are read strictly as ``HH:mm``: two digits 00-23, a colon and two
digits 00-59, nothing before or after. Anything else (``"9.30"``, ``" 10:00"``,
``"25:99"``, empty text) reads as null. All functions are built-in column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"

MINUTES_PER_DAY = 1440

# English abbreviations of the twelve months, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English weekday names, Monday first (weekday number 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock(c: Column | str) -> Column:
    """True when the text is a strict ``HH:mm`` clock time; false for other text or null."""
    c = _col(c)
    return F.coalesce((F.length(c) == 5) & c.rlike(_CLOCK_PATTERN), F.lit(False))


def clock_hour(c: Column | str) -> Column:
    """Hour 0-23 of a strict ``HH:mm`` text, else null."""
    c = _col(c)
    return F.when(is_clock(c), F.substring(c, 1, 2).cast("int"))


def clock_minutes(c: Column | str) -> Column:
    """Minute of the day 0-1439 of a strict ``HH:mm`` text, else null."""
    c = _col(c)
    return F.when(
        is_clock(c),
        F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int"),
    )


def format_clock(minutes: Column | str) -> Column:
    """``HH:mm`` text of a minute count, wrapped into one day."""
    m = F.pmod(_col(minutes), F.lit(MINUTES_PER_DAY))
    return F.format_string("%02d:%02d", (m / 60).cast("int"), m % 60)


def weekday_no(d: Column | str) -> Column:
    """Weekday number of a date, 0 = Monday to 6 = Sunday."""
    return F.weekday(_col(d))


def weekday_name_of(number: Column | str) -> Column:
    """English weekday name of a weekday number (0 = Monday), independent of the JVM locale."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(number) + 1)


def month_abbreviation(month_no: Column | str) -> Column:
    """English three-letter name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), _col(month_no))


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` key of a date (null for a null date)."""
    return F.date_format(_col(d), "yyyy-MM")
