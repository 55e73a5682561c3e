"""Validation rules that split enriched rows into valid rows and quarantine.

Each rule is a reason code and the condition under which a row fails it. A
rejected row carries the reason of the first rule it fails, in the order below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The daily job's rules, in order: reason code and the column that must be non-NULL.
STRICT_RULES = [
    ("invalid_event_ts", "event_timestamp"),
    ("missing_app_id", "app_id"),
    ("missing_status_code", "status_code"),
    ("missing_response_time_ms", "response_time_ms"),
    ("unknown_app_id", "app_name"),
]

# The lenient variant keeps unknown applications valid.
LENIENT_RULES = STRICT_RULES[:4]

REJECTION_REASONS = [reason for reason, _ in STRICT_RULES]


def is_valid(rules=STRICT_RULES) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for _, c in rules])


def rejection_reason(rules=STRICT_RULES) -> Column:
    """Reason of the first failed rule, NULL for a valid row."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(reason)) for reason, c in rules])


def valid_logs(enriched: DataFrame, rules=STRICT_RULES) -> DataFrame:
    return enriched.where(is_valid(rules))


def rejected_logs(enriched: DataFrame, rules=STRICT_RULES) -> DataFrame:
    """Rows failing any rule, with ``rejection_reason`` appended."""
    return enriched.where(~is_valid(rules)).withColumn("rejection_reason", rejection_reason(rules))


def split_lenient(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected rows under the four lenient rules, without a reason column."""
    return enriched.where(is_valid(LENIENT_RULES)), enriched.where(~is_valid(LENIENT_RULES))
