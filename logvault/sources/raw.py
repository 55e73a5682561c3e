"""Reading raw team logs, lookups and written datasets.

Raw CSV is read with a fixed all-text schema (types are applied afterwards by the
strict parsers), quotes honoured, and quoted line breaks kept inside a field, so a
multi-line stack trace stays one message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logvault.functions import decoded_path
from logvault.model import APP_REFERENCE_SCHEMA, APP_SLA_SCHEMA, RAW_LOG_SCHEMA, LakeLayout
from logvault.session import listed_at_once

# CSV dialect of the lake: RFC 4180 quoting (a quote inside a value is doubled),
# a header line in every file, and values kept byte for byte.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def parse_day(day: str | dt.date) -> dt.date:
    """A landing day given as a date or 'yyyy-MM-dd' text; anything else is refused."""
    if isinstance(day, dt.date):
        return day
    try:
        return dt.date.fromisoformat(str(day)) if len(str(day)) == 10 else _bad_day(day)
    except ValueError:
        return _bad_day(day)


def _bad_day(day) -> dt.date:
    raise ValueError(f"landing day must be yyyy-MM-dd, got {day!r}")


def raw_day_globs(layout: LakeLayout, days) -> list[str]:
    globs = []
    for day in days:
        d = parse_day(day)
        globs.append(layout.raw_day_glob(f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"))
    return globs


def read_raw_logs(spark: SparkSession, base_path: str, days) -> DataFrame:
    """Every team's raw rows of the given landing day(s), with the file they came from.

    The glob names each day's directory, so only those days' files are listed and
    read. ``source_file`` is the file's path.
    """
    if isinstance(days, (str, dt.date)):
        days = [days]
    paths = raw_day_globs(LakeLayout(base_path), days)
    return (spark.read.options(**CSV_OPTIONS).schema(RAW_LOG_SCHEMA).csv(paths)
            .withColumn("source_file", decoded_path("_metadata.file_path")))


def read_app_reference(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(APP_REFERENCE_SCHEMA).csv(
        LakeLayout(base_path).app_reference_csv)


def read_app_sla(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(APP_SLA_SCHEMA).csv(LakeLayout(base_path).app_sla_csv)


def read_csv_inferred(spark: SparkSession, path, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with names from the header and types inferred from the data.

    Inference costs an extra pass over the input, so production jobs pass schemas;
    this reader is for exploring files whose shape is not yet known.
    """
    return (spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
            .csv(path))


def read_dataset(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> DataFrame:
    """A written dataset; a schema naming the partition columns fixes their types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    with listed_at_once(spark):
        return reader.load(path)
