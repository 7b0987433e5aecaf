"""Jobs that learn from past orders and score later ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import risk
from fleetlens.sources.releases import Release
from fleetlens.sources.scratch import work_folder
from fleetlens.sources.tables import Tables
from fleetlens.sources.versioned import latest_path

LEARNED_YEAR, SCORED_YEAR = 2023, 2024


def delay_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the orders of 2023 how likely a delay is, save the model, and score the orders of 2024."""
    t = Tables(spark, data_dir)
    release = Release(spark, out_dir or work_folder(spark, "delay-risk"))
    # Learning reads the orders many times, so they are prepared and written once.
    orders = release.write("departures", risk.departures(t.shipments, t.couriers, t.fleet_units))
    model = risk.fit_delay_model(orders.filter(orders.order_year == LEARNED_YEAR))
    if model is not None:
        model.write().save(release.path("model"))
    scores = release.write("delay_risk", risk.score_delays(model, orders.filter(orders.order_year == SCORED_YEAR)))
    release.publish()
    return scores


def saved_delay_model(spark: SparkSession, out_dir: str) -> PipelineModel:
    """The model of the latest ``delay_risk`` run under ``out_dir``, for scoring new orders with ``risk.score_delays``."""
    return PipelineModel.load(f"{latest_path(spark, out_dir)}/model")
