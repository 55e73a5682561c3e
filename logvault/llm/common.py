"""Helpers shared by the corpus operators: tables, saved steps, running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logvault.session import workspace

ASCII_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def saved(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` to the cluster's shared working folder and read it back.

    Later steps start from the files, so a lost executor costs them nothing. Spark reads thousands of a file's rows at once;
    where rows pack much data, ``rows_a_file`` keeps that within memory (0: no limit).
    """
    path = workspace(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_a_file).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, a few slim columns of a saved table, marked for broadcast if it has ``max_rows`` at most."""
    return F.broadcast(df) if df.count() <= max_rows else df


def running_total(df: DataFrame, group: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add column ``before``: the sum of ``value`` over the earlier rows of the same group.

    The rows are sorted over all tasks and summed per task; the tasks' own totals,
    one row for each group and task, then give every task its starting point. So no
    group has to fit into one task. ``group`` must not be NULL.
    """
    ranged = saved(
        df.withColumn("_value", value).repartitionByRange(F.col(group), *order)
        .withColumn("_part", F.spark_partition_id()), name)
    parts = ranged.groupBy("_part", group).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, ["_part", group])
            .withColumn("before", F.col("_start") + F.col("_inside"))
            .drop("_part", "_value", "_inside", "_start"))
