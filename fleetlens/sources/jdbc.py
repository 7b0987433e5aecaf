"""Publishing tables to a relational database over JDBC.

Connection settings and credentials are always passed in by the caller
and never stored.  Each table is dropped and recreated (overwrite mode) and
its row count is read back from the database.  Writes use one connection
per partition, batched inserts and a bounded number of partitions so the
database is not flooded by a large cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw column names of the source tables (spaces of the source headers become underscores).
RAW_COLUMN_NAMES = {
    "shipments": {
        "order_id": "Order_ID", "order_date": "Order_Date", "actual_delivery_date": "Actual_Delivery_Date",
        "order_status": "Order_Status", "hub_name": "Hub_Name", "driver_id": "Driver_ID",
        "driver_name": "Driver_Name", "vehicle_code": "Vehicle_Name", "vehicle_type": "Vehicle_Type",
        "is_delayed": "Is_Delayed", "is_on_time": "Is_On_Time", "delay_reason": "Delay_Reason",
        "csat": "Customer_Satisfaction_Score", "delivery_hrs": "Delivery_Time_Hours",
        "hub_processing_hrs": "Hub_Processing_Time_Hours",
    },
    "couriers": {
        "driver_id": "DriverID", "driver_name": "DriverName", "employment_type": "Employment_Type",
        "hire_date": "Hire_Date", "experience_yrs": "Experience_Years", "perf_rating": "Performance_Rating",
    },
    "depots": {"hub_id": "Hub_ID", "hub_name": "HubName", "hub_capacity": "Hub_Capacity"},
    "fleet_units": {
        "vehicle_id": "Vehicle_ID", "vehicle_code": "Vehicle_Code", "vehicle_model": "Vehicle_Model",
        "vehicle_status": "Vehicle_Status", "purchase_date": "Purchase_Date", "breakdowns": "Breakdown",
        "maintenance_alert": "Maintenance_count_Alert",
    },
}
RAW_TABLE_NAMES = {"shipments": "raw_orders", "couriers": "raw_drivers", "depots": "raw_hubs",
                   "fleet_units": "raw_vehicles"}
ENRICHED_TABLE_NAMES = {"orders": "orders", "drivers": "drivers", "hubs": "hubs", "vehicles": "vehicles"}


def _write(df: DataFrame, url: str, table: str, properties: Mapping[str, str], partitions: int) -> None:
    props = dict(properties)
    props.setdefault("batchsize", "10000")
    df.repartition(partitions).write.jdbc(url, table, mode="overwrite", properties=props)


def _count_back(spark: SparkSession, url: str, table: str, properties: Mapping[str, str]) -> int:
    query = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
    return spark.read.jdbc(url, query, properties=dict(properties)).first()[0]


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], url: str,
                   properties: Mapping[str, str], partitions: int = 8) -> DataFrame:
    """Replace each named table in the database; return (table_name, row_count) read back."""
    counts = []
    for name, df in tables.items():
        _write(df, url, name, properties, partitions)
        counts.append((name, _count_back(spark, url, name, properties)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def publish_enriched(spark: SparkSession, enriched: Mapping[str, DataFrame], url: str,
                     properties: Mapping[str, str]) -> DataFrame:
    """Enriched orders, drivers, hubs and vehicles as tables orders, drivers, hubs, vehicles."""
    return publish_tables(spark, {ENRICHED_TABLE_NAMES[k]: v for k, v in enriched.items()}, url, properties)


def raw_copy(df: DataFrame, table: str) -> DataFrame:
    """Source table with raw column names; dates and timestamps as ISO text."""
    names = RAW_COLUMN_NAMES[table]
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("date", "timestamp", "timestamp_ntz"):
            c = c.cast("string")
        cols.append(c.alias(names.get(field.name, field.name)))
    return df.select(*cols)


def publish_raw(spark: SparkSession, sources: Mapping[str, DataFrame], url: str,
                properties: Mapping[str, str]) -> DataFrame:
    """Source tables as raw_orders, raw_drivers, raw_hubs and raw_vehicles, rows as they are."""
    return publish_tables(
        spark, {RAW_TABLE_NAMES[k]: raw_copy(v, k) for k, v in sources.items()}, url, properties)
