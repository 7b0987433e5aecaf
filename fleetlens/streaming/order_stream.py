"""Keep the current order table up to date from the order feed read as a stream.

Design:

* The landing folder is read with ``readStream`` and a fixed schema.  Each
  micro-batch is parsed with the same rules as the batch ingest; rejected
  lines go to a quarantine table.
* Per micro-batch, the winning line per order (latest landed_at, then batch,
  then line) is appended to a change log as one committed epoch folder.  An
  epoch is written once: a replayed epoch (after a failure, Spark re-runs it
  from its checkpointed offsets) finds its commit marker and is skipped, so a
  restart neither loses nor repeats a batch.
* The current table is the winner per order over the log.  Because the
  winner is a maximum, it does not depend on how the feed was cut into
  micro-batches or in which order batches arrived.  No watermark is used, so
  no late line is dropped.
* Every ``compact_every`` epochs the log is compacted into a base version,
  so reads touch one base plus the recent epochs.
* The per-hub KPI table is maintained incrementally.  For each committed
  epoch, the orders it touches are looked up in the log written before it
  (a semi-join on the epoch's order ids, no full shuffle); where the epoch's
  line beats the previous winner, the previous row's contribution is
  subtracted and the new row's added.  The KPI state (counts and exact CSAT
  sums, one row per hub) is published per epoch under that epoch's name, and
  every micro-batch first catches up on all committed epochs the state has
  not applied yet, so a crash between the two commits neither loses nor
  repeats an epoch.  Compaction only runs once the state has caught up, so
  the log before any unapplied epoch is always still separable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import is_cancelled, is_true
from fleetlens.operators.enrichment import ORDER_COLUMNS
from fleetlens.operators.feed import LINE_COLUMNS, latest_lines, parse_feed, rejected_lines, valid_lines
from fleetlens.sources import versioned
from fleetlens.sources.tables import ORDER_FEED_SCHEMA

CURRENT_COLUMNS = ["order_id", "batch_id", "line_no", "landed_at", *[c for c in ORDER_COLUMNS if c != "order_id"]]


def _epoch_name(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


def _committed_epochs(spark: SparkSession, root: str) -> dict[int, str]:
    out: dict[int, str] = {}
    for name in versioned.committed_versions(spark, root):
        out.setdefault(int(name[1:13]), name)
    return out


def current_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current row per order: the winner over the latest base and later change epochs."""
    changes_root = f"{table_dir}/changes"
    base_root = f"{table_dir}/base"
    epochs = _committed_epochs(spark, changes_root)
    bases = _committed_epochs(spark, base_root)
    paths = []
    base_epoch = -1
    if bases:
        base_epoch = max(bases)
        paths.append(f"{base_root}/{bases[base_epoch]}")
    paths += [f"{changes_root}/{name}" for e, name in sorted(epochs.items()) if e > base_epoch]
    if not paths:
        return spark.createDataFrame([], _current_schema(spark))
    lines = spark.read.schema(_current_schema(spark)).parquet(*paths)
    return latest_lines(lines).select(*CURRENT_COLUMNS)


def _current_schema(spark: SparkSession):
    from fleetlens.sources.tables import SHIPMENTS_SCHEMA
    from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

    extra = [StructField("batch_id", LongType()), StructField("line_no", LongType()),
             StructField("landed_at", TimestampNTZType())]
    by_name = {f.name: f for f in list(SHIPMENTS_SCHEMA.fields) + extra}
    return StructType([by_name[c] for c in CURRENT_COLUMNS])


KPI_STATE_COLUMNS = ["hub_name", "orders", "delayed_orders", "cancelled", "csat_sum", "csat_n"]


def _kpi_contributions(rows: DataFrame, sign: int) -> DataFrame:
    """Each row's contribution to its hub's KPI state, multiplied by ``sign``."""
    one = F.lit(sign).cast("bigint")
    return rows.select(
        "hub_name",
        one.alias("orders"),
        F.when(is_true("is_delayed"), one).otherwise(F.lit(0).cast("bigint")).alias("delayed_orders"),
        F.when(is_cancelled(), one).otherwise(F.lit(0).cast("bigint")).alias("cancelled"),
        (F.col("csat").cast("bigint") * one).alias("csat_sum"),
        F.when(F.col("csat").isNotNull(), one).otherwise(F.lit(0).cast("bigint")).alias("csat_n"),
    )


def _sum_by_hub(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("hub_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in KPI_STATE_COLUMNS[1:]])


def kpi_state(current: DataFrame) -> DataFrame:
    """KPI state of a whole set of current rows (what the incremental state must equal)."""
    return _sum_by_hub(_kpi_contributions(current, 1))


def hub_kpis_from_state(state: DataFrame) -> DataFrame:
    """Per hub (NULL a group of its own): orders, delays, cancellations, mean CSAT."""
    return state.filter(F.col("orders") > 0).select(
        "hub_name", "orders", "delayed_orders", "cancelled",
        F.when(F.col("csat_n") > 0, F.col("csat_sum") / F.col("csat_n")).alias("avg_csat"))


def hub_kpis(current: DataFrame) -> DataFrame:
    """Per hub KPIs recomputed from a whole set of current rows."""
    return hub_kpis_from_state(kpi_state(current))


def next_kpi_state(state: DataFrame, before: DataFrame, epoch_rows: DataFrame) -> DataFrame:
    """KPI state after applying one epoch's winners on top of the log ``before``.

    Only orders present in the epoch are read from ``before`` (a semi-join;
    Spark broadcasts the epoch's keys when their measured size is below the
    broadcast threshold, and shuffles otherwise).  One aggregation by order
    finds the earlier winner and the epoch's line; where the epoch's line
    wins, the earlier row's contribution is subtracted and the new one added.
    A late line that does not beat the earlier winner changes nothing.  The
    signed contributions and the previous state are summed per hub (the NULL
    hub is a group of its own); hubs left with no orders drop out.
    """
    row = F.struct(*[c for c in CURRENT_COLUMNS if c != "order_id"])
    key = F.struct("landed_at", "batch_id", "line_no")
    old_lines = before.join(epoch_rows.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.lit(False).alias("_new"), row.alias("_row"), key.alias("_key"))
    new_lines = epoch_rows.select("order_id", F.lit(True).alias("_new"), row.alias("_row"), key.alias("_key"))
    per_order = old_lines.unionByName(new_lines).groupBy("order_id").agg(
        F.max_by("_row", F.when(~F.col("_new"), F.col("_key"))).alias("_old"),
        F.max(F.when(~F.col("_new"), F.col("_key"))).alias("_old_key"),
        F.max_by("_row", F.when(F.col("_new"), F.col("_key"))).alias("_cur"),
        F.max(F.when(F.col("_new"), F.col("_key"))).alias("_cur_key"),
    )
    effective = per_order.filter(F.col("_old_key").isNull() | (F.col("_cur_key") > F.col("_old_key")))
    signed = effective.select(F.explode(F.array(
        F.struct(F.lit(1).alias("_sign"), F.col("_cur").alias("_r")),
        F.struct(F.lit(-1).alias("_sign"), F.col("_old").alias("_r")),
    )).alias("_s")).filter(F.col("_s._r").isNotNull()).select("_s._sign", "_s._r.*")
    one = F.col("_sign").cast("bigint")
    zero = F.lit(0).cast("bigint")
    contributions = signed.select(
        "hub_name",
        one.alias("orders"),
        F.when(is_true("is_delayed"), one).otherwise(zero).alias("delayed_orders"),
        F.when(is_cancelled(), one).otherwise(zero).alias("cancelled"),
        (F.col("csat").cast("bigint") * one).alias("csat_sum"),
        F.when(F.col("csat").isNotNull(), one).otherwise(zero).alias("csat_n"),
    )
    both = state.select(*KPI_STATE_COLUMNS).unionByName(contributions)
    return _sum_by_hub(both).filter(F.col("orders") != 0)


def _empty_kpi_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "hub_name string, orders bigint, delayed_orders bigint, cancelled bigint, csat_sum bigint, csat_n bigint")


def _log_paths(spark: SparkSession, table_dir: str, below_epoch: int) -> list[str]:
    """Base and change folders holding every change epoch before ``below_epoch``."""
    bases = {e: n for e, n in _committed_epochs(spark, f"{table_dir}/base").items() if e < below_epoch}
    paths, base_epoch = [], -1
    if bases:
        base_epoch = max(bases)
        paths.append(f"{table_dir}/base/{bases[base_epoch]}")
    epochs = _committed_epochs(spark, f"{table_dir}/changes")
    paths += [f"{table_dir}/changes/{n}" for e, n in sorted(epochs.items()) if base_epoch < e < below_epoch]
    return paths


def catch_up_hub_kpis(spark: SparkSession, table_dir: str) -> None:
    """Apply every committed change epoch that the KPI state has not applied yet, in epoch order."""
    state_root = f"{table_dir}/hub_kpi_state"
    applied = _committed_epochs(spark, state_root)
    done = max(applied) if applied else -1
    state_schema = _empty_kpi_state(spark).schema
    current_schema = _current_schema(spark)
    state = (spark.read.schema(state_schema).parquet(f"{state_root}/{applied[done]}") if applied
             else _empty_kpi_state(spark))
    for epoch, name in sorted(_committed_epochs(spark, f"{table_dir}/changes").items()):
        if epoch <= done:
            continue
        epoch_rows = spark.read.schema(current_schema).parquet(f"{table_dir}/changes/{name}")
        paths = _log_paths(spark, table_dir, epoch)
        before = (spark.read.schema(current_schema).parquet(*paths) if paths
                  else spark.createDataFrame([], current_schema))
        new_state = next_kpi_state(state, before, epoch_rows).coalesce(1)
        written = versioned.publish(new_state, state_root, version=f"{_epoch_name(epoch)}-{uuid.uuid4().hex[:8]}")
        state = spark.read.schema(state_schema).parquet(written)


class FeedBatchWriter:
    """``foreachBatch`` function applying one micro-batch of feed lines.

    Commits are numbered throughout the table and marked with the stream and
    its own batch number.  So a batch that runs again is skipped, while a
    stream with a new checkpoint, which counts from 0 again, adds its lines.
    One stream at a time may write to a table.
    Without ``checkpoint_dir`` all callers count as one stream.
    """

    def __init__(self, table_dir: str, compact_every: int = 20, refresh_hub_kpis: bool = True,
                 checkpoint_dir: str | None = None):
        self.table_dir = table_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir
        self.stream_id = None if checkpoint_dir else "calls"
        self.compact_every = compact_every
        self.refresh_hub_kpis = refresh_hub_kpis

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        changes_root, quarantine_root = f"{self.table_dir}/changes", f"{self.table_dir}/quarantine"
        if self.stream_id is None:
            # Spark keeps a stream's id in its checkpoint, so it outlives restarts.
            self.stream_id = json.loads(spark.read.text(f"{self.checkpoint_dir}/metadata").first()["value"])["id"]
        mark = f"-{self.stream_id}-{epoch_id}-"
        committed = _committed_epochs(spark, changes_root)
        number = next((n for n, name in committed.items() if mark in name), None)
        if number is None:
            number = max(committed, default=-1) + 1
            parsed = parse_feed(batch).persist()
            try:
                version = f"{_epoch_name(number)}{mark}{uuid.uuid4().hex[:8]}"
                if not any(mark in name for name in versioned.committed_versions(spark, quarantine_root)):
                    versioned.publish(rejected_lines(parsed), quarantine_root, version=version)
                winners = latest_lines(valid_lines(parsed).select(*LINE_COLUMNS, *ORDER_COLUMNS))
                versioned.publish(winners.select(*CURRENT_COLUMNS), changes_root, version=version)
            finally:
                parsed.unpersist()
        if self.refresh_hub_kpis:
            catch_up_hub_kpis(spark, self.table_dir)
        if self.compact_every and number > 0 and number % self.compact_every == 0:
            if number not in _committed_epochs(spark, f"{self.table_dir}/base"):
                base = current_orders(spark, self.table_dir)
                versioned.publish(base, f"{self.table_dir}/base",
                                  version=f"{_epoch_name(number)}-{uuid.uuid4().hex[:8]}")


def start_order_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       compact_every: int = 20, refresh_hub_kpis: bool = True):
    """Start the stream from ``landing_dir`` (Parquet files of feed lines) into ``table_dir``.

    Progress is checkpointed in ``checkpoint_dir``; starting again with the
    same folders resumes where the last run stopped.
    """
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(landing_dir)
    writer = lines.writeStream.foreachBatch(
        FeedBatchWriter(table_dir, compact_every, refresh_hub_kpis, checkpoint_dir)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_hub_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-hub KPIs as of the last applied epoch."""
    return hub_kpis_from_state(versioned.read_latest(spark, f"{table_dir.rstrip('/')}/hub_kpi_state"))
