"""Numeric and formatting expressions: min-max scaling, sizes, UTC time text."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F

# 2025-12-31 00:00:00 UTC: the default evaluation time of the cache and history jobs.
DEFAULT_NOW = datetime(2025, 12, 31, tzinfo=timezone.utc)


def now_literal(now: datetime | None) -> Column:
    """A TIMESTAMP literal for ``now`` (UTC when naive), defaulting to the evaluation time."""
    now = now or DEFAULT_NOW
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return F.lit(now).cast("timestamp")


def minmax_scale(c: Column, lo: float, hi: float, flat: float, by: tuple[str, ...] = ()) -> Column:
    """``lo + (x - min) / (max - min) * (hi - lo)``, or ``flat`` when max = min.

    ``min``/``max`` run over ``by``; with no keys the window is global and must only
    be used above a top-k cut, where it holds at most k rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    mn, mx = F.min(c).over(w), F.max(c).over(w)
    return (
        F.when(mx == mn, F.lit(float(flat)))
        .otherwise(F.lit(float(lo)) + (c - mn) / (mx - mn) * F.lit(float(hi - lo)))
    )


def utc_text(ts: Column, spark: SparkSession | None = None) -> Column:
    """Format a TIMESTAMP as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    spark = spark or SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def size_text(size: Column) -> Column:
    """Bytes as ``B/KB/MB/GB/TB`` text, base 1024, two decimals rounded half to even."""
    x = size.cast("double")
    units = ["B", "KB", "MB", "GB", "TB"]
    expr = None
    for i, unit in enumerate(units):
        scaled = x / F.lit(float(1024 ** i))
        text = F.concat(F.bround(scaled.cast("decimal(38,18)"), 2).cast("decimal(38,2)").cast("string"), F.lit(" " + unit))
        cond = (x < F.lit(float(1024 ** (i + 1)))) if i < len(units) - 1 else F.lit(True)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr
