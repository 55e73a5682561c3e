"""Lineage fields taken from a raw file's path.

Raw files live under ``.../raw/<team>/application_logs/year=YYYY/month=MM/day=DD/``.
The team directory is not a ``key=value`` directory, so Spark's partition discovery
cannot recover it; these expressions read it, and the landing day, from the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The team is the segment right before '/application_logs/' that follows a '/raw/'.
# Anchoring on both keeps a base path that itself contains '/raw/' harmless.
TEAM_IN_PATH = r"/raw/([^/]+)/application_logs/"
DAY_IN_PATH = r"/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_path(path) -> Column:
    """A file path as Spark reports it, percent-encoded, in the characters that name the file."""
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))


def source_team(path) -> Column:
    """The depositing team's directory name, NULL when the path has none."""
    return F.nullif(F.regexp_extract(_col(path), TEAM_IN_PATH, 1), F.lit(""))


def landing_parts(path) -> tuple[Column, Column, Column]:
    """Year, month and day of the landing directory as zero-padded strings."""
    p = _col(path)
    year = F.nullif(F.regexp_extract(p, DAY_IN_PATH, 1), F.lit(""))
    month = F.lpad(F.nullif(F.regexp_extract(p, DAY_IN_PATH, 2), F.lit("")), 2, "0")
    day = F.lpad(F.nullif(F.regexp_extract(p, DAY_IN_PATH, 3), F.lit("")), 2, "0")
    return year, month, day


def landing_date(path) -> Column:
    """Landing day of a raw file as a DATE."""
    year, month, day = landing_parts(path)
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
