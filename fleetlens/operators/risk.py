"""How likely an order is to be delayed, judged when it leaves its hub.

A logistic regression learns from the orders of one period and scores later
ones.  It sees only what is known at that moment: when the order was placed,
its hub, the time it took there, and who drives it in which vehicle.  Numbers
enter as ranges, so that their effect need not be a straight line and a missing
value simply has no effect.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import unique_orders

_ORDER_COLUMNS = ["order_date", "hub_name", "driver_id", "vehicle_code", "vehicle_type", "hub_processing_hrs", "is_delayed"]
#: All features are categories; each value has an effect of its own.
FEATURES = ["hub_name", "vehicle_type", "weekday", "month", "hub_hours", "employment_type", "experience", "rating",
            "vehicle_model", "breakdowns", "maintenance_alert"]
#: Hashed categories get one of this many places; two of them rarely share one.
_PLACES = 1 << 18


def departures(shipments: DataFrame, couriers: DataFrame, fleet_units: DataFrame) -> DataFrame:
    """One row per order with its year, ``FEATURES`` and ``is_delayed``; NULL where something is not known."""
    drivers = couriers.filter("driver_id is not null").dropDuplicates(["driver_id"]).select(
        "driver_id", "employment_type", F.floor(F.col("experience_yrs") / 3).alias("experience"), F.col("perf_rating").alias("rating"))
    vehicles = fleet_units.filter("vehicle_code is not null").dropDuplicates(["vehicle_code"]).select(
        "vehicle_code", "vehicle_model", F.floor(F.col("breakdowns") / 5).alias("breakdowns"), "maintenance_alert")
    orders = unique_orders(shipments, _ORDER_COLUMNS).join(drivers, "driver_id", "left").join(vehicles, "vehicle_code", "left")
    return orders.withColumns({
        "weekday": F.weekday("order_date"), "month": F.month("order_date"),
        # Half hours; the few orders that stay for a day or longer are alike.
        "hub_hours": F.least(F.lit(48), F.greatest(F.lit(0), F.floor(F.col("hub_processing_hrs") * 2))),
    }).select("order_id", F.year("order_date").alias("order_year"), "is_delayed", *[F.col(c).cast("string").alias(c) for c in FEATURES])


def fit_delay_model(known: DataFrame) -> PipelineModel | None:
    """A model of ``is_delayed`` from the rows of ``known`` that have it; None unless both outcomes occur."""
    known = known.filter("is_delayed is not null").withColumn("label", F.col("is_delayed").cast("double"))
    if known.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=_PLACES, categoricalCols=FEATURES)
    # The slight penalty keeps the effects of rare values small.
    return Pipeline(stages=[hasher, LogisticRegression(regParam=1e-4, standardization=False, maxIter=50)]).fit(known)


def score_delays(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """(order_id, delay_risk) for every row of ``orders``; NULL risks without a model."""
    if model is None:
        return orders.select("order_id", F.lit(None).cast("double").alias("delay_risk"))
    return model.transform(orders).select("order_id", vector_to_array("probability")[1].alias("delay_risk"))
