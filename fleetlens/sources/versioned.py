"""Table folders that are replaced as a whole, atomically for readers.

A table root holds one sub-folder per written version and a ``_commits``
folder with one empty marker per committed version.  A version becomes
visible only when its marker is created, after all its data files are
written, so a reader never sees a half-written table.  Nothing is deleted:
earlier versions stay until an operator's retention job removes them.

File system access goes through Hadoop's ``FileSystem`` so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, _, jvm = _fs(spark, root)
    commits = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(commits))


def latest_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else None


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, p, _ = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Make a completely written version visible."""
    fs, _, jvm = _fs(spark, root)
    marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{COMMITS}/{version}")
    fs.create(marker, False).close()


def new_version_name() -> str:
    """Sortable, unique version name: milliseconds since the epoch and a random suffix."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, fmt: str = "parquet", options: dict | None = None,
            version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it; return its folder."""
    version = version or new_version_name()
    path = f"{root.rstrip('/')}/{version}"
    df.write.format(fmt).options(**(options or {})).mode("errorifexists").save(path)
    commit(df.sparkSession, root, version)
    return path


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None,
                options: dict | None = None) -> DataFrame:
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
