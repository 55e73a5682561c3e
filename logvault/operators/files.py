"""File-level views of the lake: inventory, storage usage and content fingerprints.

The input is a listing: one row per file with ``path``, ``length`` (bytes) and
``modification_time``, and ``content`` for fingerprints. ``list_files`` builds
one with Spark's ``binaryFile`` source; only fingerprints read file contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvault.functions import decoded_path

# How Spark names the directory of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Defaults of the storage policy: small-file threshold (one block), replication
# factor, and the space and file-count quotas of a lake user.
SMALL_FILE_BYTES = 134_217_728
REPLICATION = 3
SPACE_QUOTA_BYTES = 5_368_709_120
FILE_QUOTA = 50_000


def list_files(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """Every file under ``root`` (recursively) as ``path, length, modification_time[, content]``.

    Without ``content`` the files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    cols = [decoded_path("_metadata.file_path").alias("path"), "length", F.col("modificationTime").alias("modification_time")]
    return files.select(*cols, *(["content"] if with_content else []))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_data_file(path: Column, length: Column) -> Column:
    """Non-empty, and not a marker or hidden file (names starting with '_' or '.')."""
    return (length > 0) & ~file_name(path).startswith("_") & ~file_name(path).startswith(".")


def latest_listing(listing: DataFrame) -> Column:
    return F.lit(listing.agg(F.max("listed_at")).first()[0])


def zone(path: Column) -> Column:
    return F.nullif(F.regexp_extract(path, r"/lake/([^/]+)/", 1), F.lit(""))


def team(path: Column) -> Column:
    """Raw and archive: the directory after the zone; elsewhere a source_team= directory."""
    by_zone = F.regexp_extract(path, r"/lake/(?:raw|archive)/([^/]+)/", 1)
    by_partition = F.regexp_extract(path, r"/source_team=([^/]*)/", 1)
    return (F.when(zone(path).isin("raw", "archive") & (by_zone != ""), by_zone)
            .when(path.contains("/source_team="), by_partition))


def partition_path(path: Column) -> Column:
    """The key=value directories of a path, in order, joined by '/'; NULL when none."""
    parts = F.regexp_extract_all(F.concat(directory(path), F.lit("/")), F.lit(r"/([^/]*=[^/]*)(?=/)"), 1)
    return F.when(F.size(parts) > 0, F.array_join(parts, "/"))


def partition_value(path: Column, column: str) -> Column:
    """The value in a path's ``column=`` directory, as rows hold it: unescaped, NULL for rows without a value."""
    value = decoded_path(F.regexp_extract(path, f"/{column}=([^/]*)/", 1))
    return F.when(path.rlike(f"/{column}=[^/]*/") & (value != NO_VALUE), value)


def file_inventory(listing: DataFrame) -> DataFrame:
    """One row per data file: zone, team, partition, size and modification time."""
    p = F.col("path")
    return (listing.where(is_data_file(p, F.col("length")))
            .select("path", zone(p).alias("zone"), team(p).alias("team"), partition_path(p).alias("partition"),
                    F.col("length").alias("size_bytes"), "modification_time"))


def storage_usage(inventory: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES,
                  replication: int = REPLICATION, space_quota: int = SPACE_QUOTA_BYTES,
                  file_quota: int = FILE_QUOTA) -> DataFrame:
    """Per directory directly holding files: counts, bytes, small files and quota use."""
    usage = (inventory.groupBy(directory(F.col("path")).alias("directory"))
             .agg(F.count(F.lit(1)).alias("file_count"),
                  F.sum("size_bytes").cast("long").alias("total_bytes"),
                  F.count_if(F.col("size_bytes") < small_file_bytes).alias("small_file_count")))
    return (usage.withColumn("replicated_bytes", (F.col("total_bytes") * replication).cast("long"))
            .withColumn("space_quota_used", F.col("replicated_bytes") / F.lit(float(space_quota)))
            .withColumn("file_quota_used", F.col("file_count") / F.lit(float(file_quota))))


def digests(listing: DataFrame, under: str = "/lake/raw/") -> DataFrame:
    """SHA-256 (lower-case hex) of each non-empty raw data file's content; repeated rows count once.

    Only paths and digests are shuffled, never the files' bytes.
    """
    p = F.col("path")
    return (listing.where(p.contains(under) & is_data_file(p, F.col("length")))
            .select("path", F.sha2(F.col("content"), 256).alias("sha256")).dropDuplicates(["path"]))


def compare_fingerprints(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Class each path as unchanged, modified, missing (baseline only) or new (current only)."""
    old = baseline.select("path", F.col("sha256").alias("old_sha256"))
    new = current.select("path", F.col("sha256").alias("new_sha256"))
    joined = old.join(new, "path", "full_outer")
    status = (F.when(F.col("old_sha256").isNull(), "new")
              .when(F.col("new_sha256").isNull(), "missing")
              .when(F.col("old_sha256") == F.col("new_sha256"), "unchanged")
              .otherwise("modified"))
    return joined.select("path", "old_sha256", "new_sha256", status.alias("status"))
