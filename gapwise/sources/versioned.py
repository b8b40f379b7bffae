"""Versioned tables for jobs that merge state batch by batch.

Every merge writes a new version folder (``{root}/{name}/v={n}``) and then a commit row
(``{root}/_commits/v={n}``), or names its last-written table as the marker. Readers take
the highest committed version, so a stop before the marker is written leaves the previous
version in force (Spark's file committer publishes a folder's files only when its job
succeeds), and re-running a version overwrites its folders with the same content. Old
versions are kept for inspection and recovery.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


_VERSION = re.compile(r"/v=(\d+)/")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # A folder without files yet has no schema to infer.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def latest_version(
    spark: SparkSession, root: str, below: int | None = None, marker: str = "_commits"
) -> int | None:
    """Highest committed version (below ``below``). ``marker`` names the table whose version
    folders mark completion: the commit rows, or a job's last-written table."""
    table = _read(spark, f"{root}/{marker}")
    if table is None:
        return None
    # Versions come from the file listing, so a version whose table is empty still counts
    # (Spark writes a schema-only file for an empty result) and no job is run.
    found = {int(m.group(1)) for f in table.inputFiles() if (m := _VERSION.search(f))}
    if below is not None:
        found = {v for v in found if v < below}
    return max(found) if found else None


def read_version(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}/v={version}")


def read_all(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All versions of a table, with the version as column ``v``; None if there is none."""
    return _read(spark, f"{root}/{name}")


def write_version(df: DataFrame, root: str, name: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/v={version}")


def commit(spark: SparkSession, root: str, version: int, note: str = "") -> None:
    spark.createDataFrame([(note,)], "note string").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/_commits/v={version}"
    )
