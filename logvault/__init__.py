"""logvault: a PySpark library for a long-term, auditable lake of application logs.

It lands team log files in a raw zone, types and enriches them with the
application registry and SLAs, quarantines bad rows with a reason, publishes
daily metrics as partitioned Parquet or ORC, exposes the lake through catalog
tables, keeps keyed and versioned records of events, incidents and audit
evidence, and runs word counts and user-supplied map and reduce steps.
"""

__version__ = "0.1.0"
