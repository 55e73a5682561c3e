"""Writing columnar datasets and text outputs.

Partitioned writes shuffle rows on the partition columns first. Without that,
every task would open a file in every partition directory it meets, giving tasks
times partitions small files. ``rebalance`` lets adaptive execution split a hot
partition (one application can hold a tenth of the rows) into several files;
``one_file_per_partition`` gives exactly one file per directory instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvault.model import OUTPUT_FORMATS


TASK_ROWS = 500_000  # rows that a task should write, unless a single directory has more


def check_format(fmt: str) -> str:
    if fmt not in OUTPUT_FORMATS:
        raise ValueError(f"output format must be one of {OUTPUT_FORMATS}, got {fmt!r}")
    return fmt


def write_dataset(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite", overwrite: str = "static",
                  one_file_per_partition: bool = False, max_records_per_file: int | None = None,
                  sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet or ORC.

    ``overwrite="dynamic"`` replaces only the partition directories that receive
    rows and leaves all others in place; ``"static"`` replaces the whole path.
    """
    check_format(fmt)
    partition_by = list(partition_by or [])
    if partition_by:
        if one_file_per_partition:
            # Each directory's rows stay in one task. The number of tasks grows with the rows, so that none gets too many.
            tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))
            df = df.repartition(tasks, *partition_by)
        else:
            df = df.hint("rebalance", *partition_by)
    if sort_by:  # files are sorted by these columns
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode(mode).format(fmt).option("compression", "zstd" if fmt == "parquet" else "zlib")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", overwrite)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, fmt: str, first: str, values: list, partition_by: list[str],
                       sort_by: list[str] | None = None) -> None:
    """Replace everything stored under each of ``values`` of the first partition column.

    Values that have nothing stored yet, as on every first run of a day, are appended in one write. The others are
    overwritten one by one, so that what their rows no longer contain goes too, also if there are no rows left.
    """
    sc = df.sparkSession.sparkContext
    new_path = sc._jvm.org.apache.hadoop.fs.Path
    fs = new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
    stored = [v for v in values if fs.exists(new_path(f"{path}/{first}={v}"))]
    if len(stored) < len(values):
        write_dataset(df.where(~F.col(first).isin(stored)) if stored else df, path, fmt, [first, *partition_by], mode="append",
                      sort_by=sort_by)
    for value in stored:
        rows = df.where(F.col(first) == F.lit(value)).drop(first)
        write_dataset(rows, f"{path}/{first}={value}", fmt, partition_by, sort_by=sort_by)


def write_single_file(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a small result as exactly one file, replacing earlier output."""
    (df.coalesce(1).write.mode("overwrite").format(check_format(fmt)).save(path))


def write_text_pairs(pairs: DataFrame, path: str, key: str = "word", value: str = "count",
                     sort: bool = True, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines; by default refuse an existing output directory.

    With ``sort``, a range-partitioned global sort on the key's bytes makes the part
    files, read in name order, one sorted sequence, without one task seeing all rows.
    """
    lines = pairs
    if sort:
        lines = lines.orderBy(F.col(key).cast("binary"))
    lines = lines.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode(mode).text(path)
