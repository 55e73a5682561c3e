"""Positions in a global order without gathering rows in one task.

A global sort range-partitions the rows: partition i holds only keys below those
of partition i+1. Each row's position is then the number of rows in earlier
partitions (a table with one row per partition, broadcast) plus its index within
its own partition. The sorted rows are checkpointed first, so that the counting
pass and the numbering pass see the very same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvault.session import checkpoint_root

# monotonically_increasing_id puts the partition index in the bits above 33.
_PARTITION_SHIFT = 33


def with_position(spark: SparkSession, ordered: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following the order of the sorted DataFrame ``ordered``."""
    checkpoint_root(spark)
    frozen = (ordered.withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (frozen.groupBy("__pid").count()
               .select("__pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    index = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _PARTITION_SHIFT)
    numbered = frozen.join(F.broadcast(offsets), "__pid")
    return (numbered.withColumn(name, (F.col("__offset") + index + 1).cast("long"))
            .drop("__pid", "__mid", "__offset"))
