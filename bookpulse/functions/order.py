"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.sources.tables import materialize


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with ``name``, its rows' numbers from 1 in the given order, which should have no ties.

    Rows are dealt to tasks by ranges of the order and numbered there. The rows in the ranges before are added; only those
    counts, one per range, pass through the driver.
    """
    dealt = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before, offsets = 0, []
    for r in sorted(dealt.groupBy("_range").count().collect()):
        offsets.append((r["_range"], before))
        before += r["count"]
    known = df.sparkSession.createDataFrame(offsets, "_range int, _before long")
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(name, inside).join(F.broadcast(known), "_range").select(*df.columns, (F.col(name) + F.col("_before")).alias(name))
