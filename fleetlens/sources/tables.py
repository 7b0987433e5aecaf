"""The project's tables, read from a folder of Parquet files.

Each table is read with a fixed schema (never inferred), so a file with a
different type fails instead of silently changing results.  Only the
columns a plan uses are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, name type, ..."`` without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SHIPMENTS_SCHEMA = flat_schema(
    "order_id bigint, order_date timestamp_ntz, actual_delivery_date timestamp_ntz, order_status string, "
    "hub_name string, driver_id bigint, driver_name string, vehicle_code string, vehicle_type string, "
    "is_delayed boolean, is_on_time boolean, delay_reason string, csat int, delivery_hrs double, "
    "hub_processing_hrs double"
)
ORDER_FEED_SCHEMA = flat_schema(
    "batch_id bigint, landed_at timestamp_ntz, line_no bigint, order_id string, order_date string, "
    "actual_delivery_date string, order_status string, hub_name string, driver_id string, driver_name string, "
    "vehicle_name string, vehicle_type string, is_delayed string, is_on_time string, delay_reason string, "
    "csat string, delivery_hrs string, hub_processing_hrs string"
)
DEPOTS_SCHEMA = flat_schema("hub_id bigint, hub_name string, hub_capacity int")
COURIERS_SCHEMA = flat_schema(
    "driver_id bigint, driver_name string, employment_type string, hire_date date, experience_yrs int, "
    "perf_rating int"
)
FLEET_UNITS_SCHEMA = flat_schema(
    "vehicle_id bigint, vehicle_code string, vehicle_model string, vehicle_status string, purchase_date date, "
    "breakdowns int, maintenance_alert int"
)
FEED_ARRIVALS_SCHEMA = flat_schema("batch_id bigint, arrived_at timestamp_ntz")

SCHEMAS: dict[str, StructType] = {
    "shipments": SHIPMENTS_SCHEMA,
    "order_feed": ORDER_FEED_SCHEMA,
    "depots": DEPOTS_SCHEMA,
    "couriers": COURIERS_SCHEMA,
    "fleet_units": FLEET_UNITS_SCHEMA,
    "feed_arrivals": FEED_ARRIVALS_SCHEMA,
}

SOURCE_TABLES = ["shipments", "couriers", "depots", "fleet_units"]
ALL_TABLES = ["shipments", "couriers", "depots", "fleet_units", "order_feed"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
