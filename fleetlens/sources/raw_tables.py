"""Typed tables from the raw files of the source systems.

The files are those of ``fleetlens.sources.files``: UTF-16, tab separated, with
a header row.  Fields may be quoted.  Dates are day first.  A date that an
analysis depends on has to be one: anything else stops the load with the text
that was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse_day_first, parse_flag
from fleetlens.sources.files import RAW_ORDER_HEADERS, read_raw_order_files
from fleetlens.sources.tables import SCHEMAS

#: Header text of each column, by table.
RAW_HEADERS = {
    "shipments": {("vehicle_code" if c == "vehicle_name" else c): header for c, header in RAW_ORDER_HEADERS.items()},
    "couriers": {
        "driver_id": "DriverID", "driver_name": "DriverName", "employment_type": "Employment Type",
        "hire_date": "Hire Date", "experience_yrs": "Experience Years", "perf_rating": "Performance Rating",
    },
    "depots": {"hub_id": "Hub ID", "hub_name": "HubName", "hub_capacity": "Hub Capacity"},
    "fleet_units": {
        "vehicle_id": "Vehicle ID", "vehicle_code": "Vehicle Code", "vehicle_model": "Vehicle Model",
        "vehicle_status": "Vehicle Status", "purchase_date": "Purchase Date", "breakdowns": "Breakdown",
        "maintenance_alert": "Maintenance count Alert",
    },
}
#: Dates without which a row means nothing.
REQUIRED_DATES = {"order_date", "hire_date", "purchase_date"}


def _typed(name: str, type_name: str) -> Column:
    text = F.col(name)
    if type_name in ("timestamp_ntz", "date"):
        day = parse_day_first(text).cast(type_name)
        if name not in REQUIRED_DATES:
            return day
        # A missing date is NULL; text that is no date stops the load.
        found = F.concat(F.lit(f"{name} is not a day-first date: "), text)
        return F.when(text.isNull(), F.lit(None)).when(day.isNotNull(), day).otherwise(F.raise_error(found).cast(type_name))
    if type_name == "boolean":
        return parse_flag(text)
    return text if type_name == "string" else F.trim(text).try_cast(type_name)


def read_typed_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of the raw files in ``folder``, with the names and types of ``table``.

    Numbers and flags that cannot be read are NULL.
    """
    raw = read_raw_order_files(spark, folder, RAW_HEADERS[table], quote='"')
    return raw.select(*[_typed(f.name, f.dataType.simpleString()).alias(f.name) for f in SCHEMAS[table].fields])
