"""How orders and the feed unfolded over time.

Corrections of an order land long after it, and batches can overtake each
other on their way.  Both questions here need an order's lines side by side in
time: which states it went through, which lines came too late to matter, and
what was known at the end of a month.  Each is answered by one shuffle on the
order id and windows over the same sort.  The backlog of a hub follows orders
from placing to delivery in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.rounding import exact_quotient, exact_ratio, round_half_up
from fleetlens.operators.cleaning import is_delivered, is_true, unique_orders
from fleetlens.operators.enrichment import ORDER_COLUMNS

STATE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def order_history(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every state an order has had, with the time from which and until which it held.

    The first state is the order's row in ``shipments``, if any, which holds
    from the beginning (NULL).  Valid feed ``lines`` follow by landing time; of
    lines that landed together the last one counts.  A line that changes nothing
    starts no new version.  The current version has a NULL ``valid_to``.
    """
    known = unique_orders(shipments).select(
        *ORDER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("bigint").alias("line_no"))
    landed = lines.select(*ORDER_COLUMNS, F.col("landed_at").alias("valid_from"), "batch_id", "line_no")
    by_order = Window.partitionBy("order_id")
    in_time = by_order.orderBy("valid_from", "batch_id", "line_no")
    state = F.struct(*STATE_COLUMNS)

    states = known.unionByName(landed).withColumns({
        "_next": F.lead(F.struct("valid_from")).over(in_time),
    }).filter(F.col("_next").isNull() | ~F.col("_next.valid_from").eqNullSafe(F.col("valid_from")))
    changes = states.withColumn("_before", F.lag(state).over(in_time)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state))
    return changes.select(
        "order_id", F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), *STATE_COLUMNS)


def batch_arrivals(feed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per batch of ``feed``: when it landed, and when it arrived (with no arrival known, when it landed)."""
    batches = feed.groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"))
    known = arrivals.select("batch_id", "arrived_at")
    return batches.join(known, "batch_id", "left").withColumn("arrived_at", F.coalesce("arrived_at", "landed_at"))


def late_line_audit(feed: DataFrame, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per batch, the valid lines that came too late: a newer state of the order had arrived before.

    The newest landing time among an order's earlier arrivals is a running
    maximum in arrival order, so that no line is compared with another one.
    """
    batches = batch_arrivals(feed, arrivals)
    arrived = lines.select("batch_id", "order_id", F.col("landed_at").alias("_landed")).join(
        batches.select("batch_id", "arrived_at"), "batch_id")
    newest_before = F.expr(
        "max(_landed) over (partition by order_id order by arrived_at "
        "range between unbounded preceding and interval '0.000001' second preceding)")
    counts = arrived.withColumn("_newest", newest_before).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("valid_lines"), F.count_if(F.col("_newest") > F.col("_landed")).alias("late_lines"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return batches.join(counts, "batch_id", "left").select(
        "batch_id", "landed_at", "arrived_at", zero("valid_lines"), zero("late_lines"),
        (F.try_divide("late_lines", "valid_lines") * 100).alias("late_pct"))


def monthly_kpi_vintages(shipments: DataFrame, feed: DataFrame, lines: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each month's figures as they were known at the end of every month in which a batch arrived.

    An order's state counts from the month end at which it is first known until
    the one at which another replaces it.  So every state is added once and
    taken away once, and running sums over month ends give all vintages; no
    order is repeated per month end.
    """
    batches = batch_arrivals(feed, arrivals).select(
        "batch_id", F.add_months(F.trunc("arrived_at", "month"), 1).alias("known_at"))
    state = F.struct(
        F.trunc("order_date", "month").alias("month"), is_delivered().alias("delivered"),
        is_true("is_on_time").cast("int").alias("on_time"), F.col("csat"))
    landed = lines.join(batches, "batch_id").groupBy("order_id", "known_at").agg(
        F.max_by(state, F.struct("landed_at", "batch_id", "line_no")).alias("state"),
        F.max(F.struct("landed_at", "batch_id", "line_no")).alias("line"))
    first = unique_orders(shipments, ["order_date", "order_status", "is_on_time", "csat"]).select(
        "order_id", F.lit("0001-01-01").cast("date").alias("known_at"), state.alias("state"),
        F.lit(None).cast(landed.schema["line"].dataType).alias("line"))
    in_time = Window.partitionBy("order_id").orderBy("known_at")
    newest = F.max("line").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    held = first.unionByName(landed).withColumn("_newest", newest).filter(
        F.col("_newest").isNull() | (F.col("line") > F.col("_newest"))
    ).withColumn("until", F.lead("known_at").over(in_time)).filter("state.delivered")

    changes = held.select("state.*", F.explode(F.array(
        F.struct(F.col("known_at").alias("since"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("since"), F.lit(-1).alias("sign")))).alias("_c")).filter("_c.since is not null")
    signed = lambda c: F.sum(F.col("_c.sign") * c)
    sums = changes.groupBy("month", F.col("_c.since").alias("since")).agg(
        signed(F.lit(1)).alias("orders"), signed(F.col("on_time")).alias("on_time"),
        signed(F.coalesce("csat", F.lit(0))).alias("csat"), signed(F.col("csat").isNotNull().cast("int")).alias("scores"))
    # From here on there are only calendar months, by month ends.
    ends = batches.select("known_at").distinct().withColumn(
        "later", F.count(F.lit(1)).over(Window.orderBy(F.desc("known_at"))) - 1)
    known = ends.join(sums, (F.col("since") <= F.col("known_at")) & (F.col("month") < F.col("known_at")))
    total = known.groupBy("known_at", "later", "month").agg(
        *[F.sum(c).alias(c) for c in ("orders", "on_time", "csat", "scores")]).filter("orders > 0")
    figures = total.select(
        "known_at", "later", "month", F.col("orders").alias("total_orders"),
        round_half_up(exact_ratio(F.col("on_time"), F.col("orders"), 100), 2).alias("on_time_rate_pct"),
        round_half_up(exact_quotient(F.col("csat").cast("decimal(23,0)"), F.col("scores")), 3).alias("avg_csat"))
    values = F.struct("total_orders", "on_time_rate_pct", "avg_csat")
    by_month = Window.partitionBy("month").orderBy("known_at")
    following = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    after = F.lead(values).over(by_month)
    return figures.withColumn("_changes", after.isNotNull() & ~after.eqNullSafe(values)).select(
        "known_at", F.year("month").alias("order_year"), F.month("month").alias("order_month"),
        "total_orders", "on_time_rate_pct", "avg_csat",
        # Nothing changes from here on, and no later month end lacks the month.
        (~F.bool_or("_changes").over(following) & (F.count(F.lit(1)).over(following) == F.col("later") + 1)).alias("settled"))


def hub_backlog(shipments: DataFrame) -> DataFrame:
    """Per hub and day with a change: orders placed, delivered, open at its end, and the most open at any moment.

    Moments are added up within a day and days within a hub, so that no task
    follows a busy hub through all its orders.
    """
    orders = unique_orders(shipments, ["hub_name", "order_date", "actual_delivery_date", "order_status"]).filter(
        is_delivered() & (F.col("actual_delivery_date") >= F.col("order_date")))
    change = lambda at, placed: F.struct(
        F.col(at).alias("at"), F.lit(placed).alias("placed"), F.lit(1 - placed).alias("delivered"))
    changes = orders.select(
        "hub_name", F.explode(F.array(change("order_date", 1), change("actual_delivery_date", 0))).alias("_c"))
    moments = changes.select("hub_name", F.to_date("_c.at").alias("day"), "_c.*").groupBy("hub_name", "day", "at").agg(
        F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
    gained = F.sum(F.col("placed") - F.col("delivered"))
    days = moments.withColumn("_gained", gained.over(Window.partitionBy("hub_name", "day").orderBy("at"))).groupBy(
        "hub_name", "day").agg(
        F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"),
        F.max("_gained").alias("_most_gained"), F.min("at").alias("_first"))
    by_day = Window.partitionBy("hub_name").orderBy("day")
    open_at_end = gained.over(by_day)
    at_start = open_at_end - F.col("placed") + F.col("delivered")
    # The day begins with the orders of the day before, unless something changes at midnight itself.
    begins = F.when(F.col("_first") > F.col("day").cast("timestamp_ntz"), at_start)
    return days.select(
        "hub_name", "day", "placed", "delivered", open_at_end.alias("open_at_end"),
        F.greatest(at_start + F.col("_most_gained"), begins).alias("peak_open"))
