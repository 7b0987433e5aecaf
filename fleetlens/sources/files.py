"""Raw order files and the CSV export of the enriched tables.

Raw files are UTF-16 (with a byte-order mark), tab separated, CRLF line
ends, with a header row whose column order can differ from file to file.
Spark's CSV reader decodes UTF-16 only in multi-line mode, which reads each
file in one task; many files are still read in parallel.  Columns are bound
to names per file from that file's own header row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.sources.versioned import publish, read_latest

# Raw header text of each order column, as the source system writes it.
RAW_ORDER_HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "actual_delivery_date": "Actual Delivery Date",
    "order_status": "Order Status",
    "hub_name": "Hub Name",
    "driver_id": "Driver ID",
    "driver_name": "Driver Name",
    "vehicle_name": "Vehicle Name",
    "vehicle_type": "Vehicle Type",
    "is_delayed": "Is Delayed",
    "is_on_time": "Is On Time",
    "delay_reason": "Delay Reason",
    "csat": "Customer Satisfaction Score",
    "delivery_hrs": "Delivery Time Hours",
    "hub_processing_hrs": "Hub Processing Time Hours",
}


def read_raw_order_files(spark: SparkSession, folder: str, headers: Mapping[str, str] = RAW_ORDER_HEADERS,
                         encoding: str = "UTF-16", quote: str = "") -> DataFrame:
    """One row per data line of every file in ``folder``, columns bound by header name.

    Values are the exact field text (no trimming; quotes are text unless
    ``quote`` names their character); an empty field is NULL.  A file whose first row lacks any expected header fails
    the read, as does an unreadable file.
    """
    width = len(headers)
    schema = StructType([StructField(f"c{i}", StringType(), True) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("encoding", encoding)
        .option("multiLine", "true")
        .option("quote", quote)
        .option("escape", quote or "\\")
        .option("mode", "FAILFAST")
        .csv(folder)
        .select("*", F.col("_metadata.file_path").alias("_path"), F.monotonically_increasing_id().alias("_seq"))
    )
    cells = F.array(*[f"c{i}" for i in range(width)])
    at = [f"_at{i}" for i in range(width)]
    # Where each expected header stands in a file: one small row per file, so that no line has to be shuffled to it.
    first = raw.groupBy("_path").agg(F.min_by(cells, F.col("_seq")).alias("_h")).select(
        "_path", *[F.array_position("_h", h).cast("int").alias(a) for h, a in zip(headers.values(), at)])
    values = [F.get(cells, F.col(a) - 1) for a in at]
    all_found = reduce(and_, [F.col(a) > 0 for a in at])
    is_header = reduce(and_, [v.eqNullSafe(F.lit(h)) for v, h in zip(values, headers.values())])
    # The check is part of the row filter, which no column selection can drop.
    missing = F.raise_error(F.concat(F.lit("missing or incomplete header row in "), F.col("_path"))).cast("boolean")
    data = raw.join(F.broadcast(first), "_path").filter(F.when(all_found, ~is_header).otherwise(missing))
    return data.select(
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("source_file"),
        *[F.when(v != F.lit(""), v).alias(name) for v, name in zip(values, headers)])


CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _iso_text(name: str) -> Column:
    """A timestamp as ISO text, with a fraction only where there is one."""
    text = F.replace(F.col(name).cast("string"), F.lit(" "), F.lit("T"))
    point = F.instr(text, ".")
    return F.when(point > 0, F.rpad(text, point + 6, F.lit("0"))).otherwise(text).alias(name)


def export_csv(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as a new committed version of ``out_dir/<name>``; return the folders."""
    def written(df: DataFrame) -> DataFrame:
        return df.select(*[_iso_text(c) if t == "timestamp_ntz" else F.col(c) for c, t in df.dtypes])

    return {name: publish(written(df), f"{out_dir.rstrip('/')}/{name}", "csv", CSV_OPTIONS) for name, df in tables.items()}


def read_enriched(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read the latest exported version of one table with a fixed schema; malformed values fail."""
    options = dict(CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
    return read_latest(spark, f"{out_dir.rstrip('/')}/{name}", "csv", schema=schema, options=options)
