"""Strict parsing of log text into typed values.

Log files are text, and teams write numbers and times in many shapes. These
expressions accept exactly one documented shape each and give NULL for anything
else, without raising, so that bad rows reach quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII decimal digits, and nothing else (no spaces).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# ISO-8601: a date, optionally followed by 'T' or a space and a time with an optional
# fraction of a second and an optional 'Z' or +-HH:MM offset.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """INT when the whole text is an optional sign and digits within 32-bit range, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def iso_timestamp(c) -> Column:
    """Parse ISO-8601 text into a TIMESTAMP; text without a zone is taken as UTC.

    Impossible dates or times (February 30th, hour 25) give NULL.
    """
    c = _col(c)
    has_zone = c.endswith("Z") | F.substring(c, -6, 1).isin("+", "-")
    zoned = (F.when(F.length(c) == 10, F.concat(c, F.lit("T00:00:00Z")))
             .when(has_zone, c).otherwise(F.concat(c, F.lit("Z"))))
    return F.when(c.rlike(ISO_TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")
