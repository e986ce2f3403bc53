"""Versioned Parquet tables: each write goes to a new version folder.

A table lives at ``<root>/v=<n>``. A version counts once Spark's job commit has
written its ``_SUCCESS`` marker, so readers never see a half-written version and
replacing a table is atomic: a failed write leaves the previous version current.
Old versions are kept, which lets a reader pin or revisit a past state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write has committed, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(n)
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def read_current(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The current version of the table at ``root``; an empty frame of ``schema`` if none exists."""
    v = current_version(spark, root)
    if v is None:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_next(df: DataFrame, root: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root`` and return its number.

    The new folder is written fully before it counts, so the write may read the
    current version of the same table.
    """
    spark = df.sparkSession
    v = (current_version(spark, root) or 0) + 1
    while path_exists(spark, version_path(root, v)):
        v += 1  # an earlier attempt left an uncommitted folder; never reuse it
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, v))
    return v
