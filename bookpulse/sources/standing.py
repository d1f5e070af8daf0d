"""Tables that jobs keep up to date in place, changed by one commit at a time.

A change is written aside, in folders that no reader looks at, and then published for all tables together by one small
commit file. A job that stops earlier leaves the tables as they were, and its next run writes over what it left behind.
Rows are replaced by key: a commit names, for each table, the keys whose earlier rows no longer count.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StandingTables:
    """The tables under ``location``, a folder on shared storage, whose rows are replaced by their ``key``.

    ``schemas`` gives each table's columns. One job may write at a time; a second one that commits meanwhile gets an error.
    """

    def __init__(self, spark: SparkSession, location: str, schemas: dict[str, str], key: str = "file_id") -> None:
        self.spark, self.location, self.schemas, self.key = spark, location.rstrip("/"), schemas, key

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folder(self, name: str) -> str:
        """A folder beside the tables, for what a job must remember between commits."""
        path, storage = self._path(name)
        storage.mkdirs(path)
        return path.toString()

    def versions(self) -> list[int]:
        """The numbers of all published changes, in order."""
        path, storage = self._path("commits")
        return sorted(int(f.getPath().getName()) for f in storage.listStatus(path)) if storage.exists(path) else []

    def _parts(self, name: str, schema: str) -> DataFrame | None:
        """What the published changes wrote under ``name``, with the number of the change."""
        written = [self._path(f"{name}/version={v}") for v in self.versions()]
        folders = [path.toString() for path, storage in written if storage.exists(path)]
        if not folders:
            return None
        return self.spark.read.schema(f"{schema}, version LONG").option("basePath", f"{self.location}/{name}").parquet(*folders)

    def read(self, name: str) -> DataFrame:
        """The rows of a table as of the last commit."""
        rows = self._parts(name, self.schemas[name])
        if rows is None:
            return self.spark.createDataFrame([], self.schemas[name])
        replaced = self._parts(f"{name}_replaced", f"{self.key} STRING")
        if replaced is not None:
            last = replaced.groupBy(self.key).agg(F.max("version").alias("since"))
            rows = rows.join(last, self.key, "left").where(F.col("since").isNull() | (F.col("version") >= F.col("since")))
        return rows.select(*[c.name for c in self.spark.createDataFrame([], self.schemas[name]).schema])

    def commit(self, changes: dict[str, tuple[DataFrame, DataFrame | None]]) -> int:
        """Publish ``{table: (new rows, keys whose earlier rows go)}`` and return the number of the change."""
        version = max(self.versions(), default=-1) + 1
        for name, (rows, replaced) in changes.items():
            rows.write.mode("overwrite").parquet(f"{self.location}/{name}/version={version}")
            if replaced is not None:
                replaced.select(self.key).distinct().write.mode("overwrite").parquet(f"{self.location}/{name}_replaced/version={version}")
        path, storage = self._path(f"commits/{version}")
        try:
            storage.create(path, False).close()
        except Py4JJavaError as error:
            raise RuntimeError(f"another job has published change {version} of {self.location}") from error
        return version
