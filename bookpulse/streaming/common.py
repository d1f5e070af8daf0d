"""Stream sources and sinks shared by the streaming jobs.

Every sink writes a micro-batch to a folder of its own by ``foreachBatch``. Re-running a batch after a failure overwrites
that folder, so a restart repeats and loses nothing. Running totals are kept as a log of partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from bookpulse.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files under ``folder`` as a stream, all waiting ones or ``max_files_per_trigger`` in a batch.

    ``pattern`` selects files by name (for a folder that holds several tables).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch) -> None:
    """Process everything available now, then stop; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode("append")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_writer(out: str):
    """foreachBatch sink for append-only rows, to ``<out>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


@dataclass(frozen=True)
class Mergeable:
    """An aggregate that can be taken of parts and then of the parts' results.

    ``first`` turns arrived rows into one row per ``keys``; ``again`` gives each value column from rows of that form.
    """

    keys: list[str]
    first: Callable[[DataFrame], DataFrame]
    again: dict[str, Column]

    def merge(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.keys).agg(*[how.alias(name) for name, how in self.again.items()])


class AggregateLog:
    """A running aggregate as a log of partial ones, in place of streaming state.

    Each batch adds one part. Every ``fan`` parts of one level are merged into one of the next, so after ``n`` batches a
    reader finds at most ``fan - 1`` parts on each of about ``log(n)`` levels, and each row is rewritten once a level. A part
    counts when its write has succeeded, and no longer when the merged one has; a batch that is run again replaces its part.
    """

    def __init__(self, spark: SparkSession, out: str, aggregate: Mergeable, fan: int = 8) -> None:
        self.spark, self.out, self.aggregate, self.fan = spark, out.rstrip("/"), aggregate, fan
        self.written: set[tuple[int, int]] = set()

    def _storage(self):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path, path(self.out).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folder(self, part: tuple[int, int]) -> str:
        return f"{self.out}/level={part[0]}/part={part[1]}"

    def parts(self) -> list[tuple[int, int]]:
        """Level and number of every part that counts."""
        path, storage = self._storage()
        done = {tuple(int(x.partition("=")[2]) for x in f.getPath().getParent().toString().split("/")[-2:])
                for f in storage.globStatus(path(f"{self.out}/level=*/part=*/_SUCCESS")) or []}
        levels = max((level for level, _ in done), default=0)
        return sorted((level, n) for level, n in done
                      if not any((level + up, n // self.fan ** up) in done for up in range(1, levels - level + 1)))

    def _write(self, rows: DataFrame, part: tuple[int, int]) -> None:
        rows.write.mode("overwrite").parquet(self._folder(part))
        self.written.add(part)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Log a batch and merge what is due; for ``foreachBatch``."""
        parts = self.parts()
        if any(level and n == batch_id // self.fan ** level for level, n in parts):
            return  # the batch is in a merged part already
        self._write(self.aggregate.first(batch), (0, batch_id))
        level, number = 0, batch_id
        while number % self.fan == self.fan - 1:
            due = [p for p in self.parts() if p[0] == level and p[1] // self.fan == number // self.fan]
            level, number = level + 1, number // self.fan
            self._write(self.aggregate.merge(self.spark.read.parquet(*map(self._folder, due))), (level, number))
            path, storage = self._storage()
            for part in self.written.intersection(due):  # parts of earlier runs stay, unread
                storage.delete(path(self._folder(part)), True)

    def read(self) -> DataFrame:
        """One row per key over all batches so far."""
        return self.aggregate.merge(self.spark.read.parquet(*map(self._folder, self.parts())))
