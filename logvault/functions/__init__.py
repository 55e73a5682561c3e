"""Column expressions built only from Spark's own SQL functions, so that they stay
inside whole-stage code generation and can be pushed down where Spark allows."""

from logvault.functions.parse import iso_timestamp, strict_int, utc_date, utc_hour
from logvault.functions.paths import decoded_path, landing_date, landing_parts, source_team

__all__ = [
    "decoded_path",
    "iso_timestamp",
    "landing_date",
    "landing_parts",
    "source_team",
    "strict_int",
    "utc_date",
    "utc_hour",
]
