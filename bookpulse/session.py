"""Session helpers: ship this package to the executors' Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_FLAG = "bookpulse.package.shipped"


def ship_package(spark: SparkSession, folder: str) -> str:
    """Zip the ``bookpulse`` package into ``folder`` and add it with ``addPyFile``.

    Python stages (the UDTF file parser, TextRank, batch generation) import
    ``bookpulse`` on executors; this makes that work without installing it there.
    Done once per session.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return ""
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "bookpulse.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
    return target


def ensure_shipped(spark: SparkSession) -> None:
    """Ship the package once per session, zipped in a fresh driver-side folder."""
    if spark.conf.get(_SHIPPED_FLAG, "false") != "true":
        ship_package(spark, tempfile.mkdtemp(prefix="bookpulse-pyfiles-"))
