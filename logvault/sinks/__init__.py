"""Writers for the lake's datasets and landing zone."""

from logvault.sinks.datasets import check_format, replace_partitions, write_dataset, write_single_file, write_text_pairs
from logvault.sinks.landing import land_lookup, land_raw_logs

__all__ = [
    "check_format",
    "land_lookup",
    "land_raw_logs",
    "replace_partitions",
    "write_dataset",
    "write_single_file",
    "write_text_pairs",
]
