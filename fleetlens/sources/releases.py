"""Several tables that change together.

A release is one version folder with a sub-folder per table.  Its commit marker
is created after all tables are written, so a reader sees either every table of
the release or none, and never a mix with an earlier one.  A job that fails
leaves the previous release in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.versioned import commit, latest_path, new_version_name, subfolders


class Release:
    """Tables written under ``root`` that become visible with ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._version = spark, root.rstrip("/"), new_version_name()
        self.tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """The folder in this release for the table, or anything else, called ``name``."""
        return f"{self._root}/{self._version}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as read from its files, for later tables to build on."""
        path = self.path(name)
        df.write.mode("errorifexists").parquet(path)
        self.tables[name] = self._spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def publish(self) -> None:
        """Make all tables written so far visible at once."""
        commit(self._spark, self._root, self._version)


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the latest release under ``root``; no tables before the first one."""
    path = latest_path(spark, root)
    return {name: spark.read.parquet(f"{path}/{name}") for name in subfolders(spark, path)} if path else {}
