"""The landed order feed: parse, validate, summarise and merge.

Lines arrive as text in daily batches.  ``parse_feed`` turns every line
into typed columns with JVM-side expressions and keeps the reason a line is
rejected; ``valid_lines`` and ``rejected_lines`` split on it.  The merge
keeps, per order, the line that landed last (then the larger batch, then
the larger line number) and replaces the order's whole row with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import (
    empty_to_null,
    parse_day_first,
    parse_decimal_point,
    parse_flag,
    parse_score,
    parse_whole_number,
)
from fleetlens.operators.cleaning import unique_orders
from fleetlens.operators.enrichment import ORDER_COLUMNS

TEXT_COLUMNS = ["order_status", "hub_name", "driver_name", "vehicle_type", "delay_reason"]
LINE_COLUMNS = ["batch_id", "line_no", "landed_at"]

# Rejection reasons, in the order they are checked.
REASON_BAD_ORDER_ID = "order_id is not a whole number"
REASON_BAD_ORDER_DATE = "order_date is not a day-first date"


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed order columns for every feed line, plus ``reject_reason`` (NULL when valid)."""
    order_id = parse_whole_number(F.col("order_id"))
    order_date = parse_day_first(F.col("order_date"))
    typed = feed.select(
        *LINE_COLUMNS,
        order_id.alias("order_id"),
        order_date.alias("order_date"),
        parse_day_first(F.col("actual_delivery_date")).alias("actual_delivery_date"),
        empty_to_null(F.col("order_status")).alias("order_status"),
        empty_to_null(F.col("hub_name")).alias("hub_name"),
        parse_whole_number(F.col("driver_id")).alias("driver_id"),
        empty_to_null(F.col("driver_name")).alias("driver_name"),
        empty_to_null(F.col("vehicle_name")).alias("vehicle_code"),
        empty_to_null(F.col("vehicle_type")).alias("vehicle_type"),
        parse_flag(F.col("is_delayed")).alias("is_delayed"),
        parse_flag(F.col("is_on_time")).alias("is_on_time"),
        empty_to_null(F.col("delay_reason")).alias("delay_reason"),
        parse_score(F.col("csat")).alias("csat"),
        parse_decimal_point(F.col("delivery_hrs")).alias("delivery_hrs"),
        parse_decimal_point(F.col("hub_processing_hrs")).alias("hub_processing_hrs"),
    )
    reason: Column = (
        F.when(F.col("order_id").isNull(), F.lit(REASON_BAD_ORDER_ID))
        .when(F.col("order_date").isNull(), F.lit(REASON_BAD_ORDER_DATE))
    )
    return typed.withColumn("reject_reason", reason)


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Valid typed lines, one row per (batch_id, line_no); re-sent lines stay separate."""
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_lines(parsed: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Quarantine rows: batch, line number, landing time and reason (with the raw text if given)."""
    bad = parsed.filter(F.col("reject_reason").isNotNull()).select(*LINE_COLUMNS, "reject_reason")
    if feed is None:
        return bad
    raw = feed.select("batch_id", "line_no", F.col("order_id").alias("raw_order_id"),
                      F.col("order_date").alias("raw_order_date"))
    return bad.join(raw, ["batch_id", "line_no"], "left")


def ingest_order_feed(feed: DataFrame) -> DataFrame:
    """Typed valid order lines keyed by (batch_id, line_no)."""
    return valid_lines(parse_feed(feed)).select(*LINE_COLUMNS[:2], "landed_at", *ORDER_COLUMNS)


def _winner_key() -> Column:
    return F.struct("landed_at", "batch_id", "line_no")


def latest_lines(lines: DataFrame) -> DataFrame:
    """Per order_id, the valid line with the latest (landed_at, batch_id, line_no).

    A ``max_by`` aggregation: partial aggregation keeps one candidate per
    order and task before the shuffle, so a heavily corrected order never
    gathers all its lines in one place.
    """
    cols = [c for c in lines.columns if c != "order_id"]
    win = lines.groupBy("order_id").agg(F.max_by(F.struct(*cols), _winner_key()).alias("_w"))
    return win.select("order_id", *[F.col(f"_w.{c}").alias(c) for c in cols])


def merge_order_feed(shipments: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Orders with the winning feed line replacing the whole row where one exists.

    Idempotent: merging the same lines again selects the same winners.
    """
    current = unique_orders(shipments).select(*ORDER_COLUMNS)
    winners = latest_lines(feed_lines).select(*ORDER_COLUMNS)
    kept = current.join(winners.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(winners)


def feed_batch_summary(feed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per batch: lines, valid and rejected lines, corrections to known orders and new orders."""
    parsed = parse_feed(feed).select("batch_id", "landed_at", "order_id", "reject_reason")
    known = shipments.select("order_id").distinct().withColumn("_known", F.lit(True))
    tagged = parsed.join(known, "order_id", "left")
    valid = F.col("reject_reason").isNull()
    return tagged.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("rejected_lines"),
        F.count_if(valid & F.coalesce(F.col("_known"), F.lit(False))).alias("corrections"),
        F.count_if(valid & F.col("_known").isNull()).alias("new_order_lines"),
    ).orderBy("batch_id")
