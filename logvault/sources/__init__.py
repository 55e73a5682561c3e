"""Readers for the lake's raw files, lookups and published datasets."""

from logvault.sources.raw import (
    read_app_reference,
    read_app_sla,
    read_csv_inferred,
    read_dataset,
    read_raw_logs,
)

__all__ = [
    "read_app_reference",
    "read_app_sla",
    "read_csv_inferred",
    "read_dataset",
    "read_raw_logs",
]
