"""Ranks and tiles that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  That is fine for the bounded tables (hubs, months, reasons) but not
for driver- or vehicle-level tables, which grow with the data.  The helpers
here compute the same numbers with aggregations and a bounded broadcast:

* ``rank_by_value_counts`` - competition rank from the count of rows per
  distinct value (one small window over distinct values, then a join back);
* ``global_positions`` - a 1-based row position in a total order, from a
  distributed range sort, a checkpoint and per-partition offsets (one row per
  partition is all that is broadcast);
* ``ntile_from_position`` - ``NTILE(k)`` from a position and the row count.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    On a cluster the folder must be shared storage named by
    ``spark.checkpoint.dir``; a machine-local temporary folder is used only
    when the session runs in local mode and no folder was configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="fleetlens-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def _sort_key(col: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def rank_by_value_counts(
    df: DataFrame,
    value_col: str,
    name: str,
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """Add the competition rank (ties share, gaps follow) of ``value_col``.

    NULL values and NULL partition keys form groups of their own.  The work
    is one aggregation to distinct (partition, value) pairs - small when the
    values are rounded rates or counts - a window over those pairs and a
    null-safe join back.
    """
    keys = list(partition_cols) + [value_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy(*partition_cols).orderBy(_sort_key(value_col, descending, nulls_first))
    ranks = counts.select(
        *keys,
        (F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias(name),
    )
    left = df.alias("_l")
    right = ranks.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return left.join(right, cond, "left").select("_l.*", F.col(f"_r.{name}"))


def global_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order_by`` (ties broken by it).

    The sort is a distributed range sort.  Its result is checkpointed so
    that partition boundaries are fixed, then each row's position is its
    index inside the partition plus the row count of all earlier partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # one row per partition of the sorted data: a bounded broadcast
    joined = tagged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_part", "_mono", "_local", "_offset")


def ntile_from_position(position: Column, total: Column, k: int) -> Column:
    """``NTILE(k)`` of the row at 1-based ``position`` among ``total`` rows.

    Groups are as equal as possible and earlier groups take the extra rows.
    """
    q = F.floor(total / F.lit(k))
    r = total - q * F.lit(k)
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - 1 - big) / q) + 1)
        .cast("int")
    )
