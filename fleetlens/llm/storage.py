"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.scratch import work_folder
from fleetlens.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and return the table read from there.

    Later steps then start from files that outlive any executor, instead of
    repeating the work or depending on blocks that one machine holds.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
