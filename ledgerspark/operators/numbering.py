"""Row numbers over sorted tables of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialise

# Spark's increasing ids hold the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """The rows numbered from 1 in the given order, as bigint column ``name``.

    The rows are sorted by range and written once; each partition then adds the
    number of rows before it. Only the partitions' sizes meet in one task.
    """
    rows = materialise(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_part", F.shiftright("_at", PARTITION_BIT))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_at") - F.shiftleft("_part", PARTITION_BIT)
    return rows.join(starts, "_part").withColumn(name, F.col("_start") + place + 1).select(*df.columns, name)
