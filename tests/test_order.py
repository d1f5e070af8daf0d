"""Row numbers over whole tables, and baskets of very long sessions."""

from __future__ import annotations

from pyspark.sql import functions as F

from bookpulse.functions.order import numbered
from bookpulse.plans import jobs


def test_numbers_run_through_all_ranges(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("n"), F.lit("x").alias("other")).repartition(7)
    got = numbered(df, "place", F.col("n").desc()).collect()
    assert {r.n: r.place for r in got} == {n: 5000 - n for n in range(5000)}
    assert numbered(df.where("false"), "place", F.col("n")).count() == 0


def test_upload_history_needs_no_window_over_all_rows(spark, sf_dir):
    plan = jobs.upload_history_job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_range" in line for line in windows)
