"""Writing jobs: versioned tables, CSV export and read-back, raw files and report runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import repeated_ids, unique_orders, without_copies
from fleetlens.plans import jobs, pipelines
from fleetlens.sources import versioned
from fleetlens.sources.files import export_csv, read_enriched, read_raw_order_files
from fleetlens.sources.tables import flat_schema


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"fleetlens-{prefix}-")


def test_versioned_tables_expose_only_committed_versions(spark):
    root = os.path.join(_fresh("versions"), "t")
    assert versioned.latest_path(spark, root) is None
    first = versioned.publish(spark.range(3), root)
    # a folder written without its commit marker stays invisible
    spark.range(10).write.parquet(os.path.join(root, "v999999999999999-unfinished"))
    assert versioned.latest_path(spark, root) == first
    second = versioned.publish(spark.range(5), root)
    assert versioned.read_latest(spark, root).count() == 5
    assert os.path.exists(first.replace("file:", "")) and second != first


def test_export_round_trip_and_replacement(spark, sf_tiny):
    out = _fresh("export")
    counts = {r.table_name: r.row_count for r in pipelines.enrich_and_export(spark, sf_tiny, out).collect()}
    assert counts["orders_all"] == jobs.enrich_orders(spark, sf_tiny).count()
    assert counts["hubs_enriched"] == 48
    # a second run replaces what readers see with the new version
    pipelines.enrich_and_export(spark, sf_tiny, out)
    assert len(versioned.committed_versions(spark, f"{out}/export/orders_all")) == 2
    checked = pipelines.read_enriched_files(spark, sf_tiny, _fresh("readback")).collect()
    assert all(r.matches for r in checked)


def test_same_rows_are_told_from_moved_values_and_other_counts_without_a_shuffle_of_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, b string, c double")
    rows = [("x", None, 1.0), ("x", None, 1.0), (None, "y", None), ("", "z", 0.0)]
    assert pipelines.same_multiset(table(rows), table(rows[::-1]))
    for other in (rows[1:], [*rows[1:], rows[2]], [(None, "x", 1.0), *rows[1:]], [*rows[:3], (None, "z", 0.0)]):
        assert not pipelines.same_multiset(table(rows), table(other))


def test_only_repeated_orders_are_compared(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "n"), (None, "n"), (None, "m")]
    orders = spark.createDataFrame(rows, "order_id long, v string")
    found = without_copies(orders, repeated_ids(orders)).collect()
    assert sorted(map(str, found)) == sorted(map(str, unique_orders(orders).collect()))


def test_exported_times_have_a_fraction_only_where_needed(spark):
    texts = ["2024-01-02T03:04:00", "2024-01-02T03:04:05.120000"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("CAST(t AS timestamp_ntz) AS t")
    folder = _fresh("times")
    export_csv({"times": times}, folder)
    lines = [r.value for r in spark.read.text(f"{folder}/times/v*").collect()]
    assert sorted(x for x in lines if x != "t") == texts
    back = read_enriched(spark, folder, "times", times.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, times.collect()))


def test_malformed_export_field_fails_the_read(spark):
    root = _fresh("bad")
    table = os.path.join(root, "hubs_enriched")
    version = os.path.join(table, "v000000000000001-bad")
    os.makedirs(version)
    with open(os.path.join(version, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("hub_id,hub_name,hub_capacity\n1,North Hub,12x\n")
    os.makedirs(os.path.join(table, "_commits"))
    open(os.path.join(table, "_commits", "v000000000000001-bad"), "w").close()
    schema = flat_schema("hub_id bigint, hub_name string, hub_capacity int")
    with pytest.raises(Exception):
        read_enriched(spark, root, "hubs_enriched", schema).collect()


def _write_tsv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", encoding="utf-16", newline="") as fh:
        fh.write("\r\n".join("\t".join(r) for r in [header, *rows]) + "\r\n")


def test_raw_files_bind_columns_by_header(spark):
    folder = _fresh("raw")
    headers = ["Order ID", "Order Date", "Actual Delivery Date", "Order Status", "Hub Name", "Driver ID",
               "Driver Name", "Vehicle Name", "Vehicle Type", "Is Delayed", "Is On Time", "Delay Reason",
               "Customer Satisfaction Score", "Delivery Time Hours", "Hub Processing Time Hours"]
    # made-up order lines; the second file lists its columns in reverse order
    row = ["7", "03/04/2023 10:00", "", "Delivered", "Łódź Hub ", "12", "Zoë Ångström", "VAN-1", "Van", "True",
           "False", "", "4", "12,5", "1.25"]
    _write_tsv(os.path.join(folder, "batch_1.tsv"), headers, [row])
    _write_tsv(os.path.join(folder, "batch_2.tsv"), headers[::-1], [row[::-1]])
    got = read_raw_order_files(spark, folder).orderBy("source_file").collect()
    assert [r.source_file for r in got] == ["batch_1.tsv", "batch_2.tsv"]
    for r in got:
        assert (r.order_id, r.hub_name, r.driver_name, r.delivery_hrs) == ("7", "Łódź Hub ", "Zoë Ångström", "12,5")
        assert r.actual_delivery_date is None and r.vehicle_name == "VAN-1" and r.csat == "4"


def test_raw_file_without_header_fails(spark):
    folder = _fresh("noheader")
    _write_tsv(os.path.join(folder, "batch_3.tsv"), ["7", "03/04/2023"] + [""] * 13, [["8"] + [""] * 14])
    _write_tsv(os.path.join(one_line := _fresh("oneline"), "batch_4.tsv"), ["7", "03/04/2023"] + [""] * 13, [])
    for lines in (read_raw_order_files(spark, folder), read_raw_order_files(spark, one_line)):
        for read in (lines.collect, lines.count, lines.select("order_id").collect):
            with pytest.raises(Exception, match="missing or incomplete header"):
                read()


def test_run_business_reports_counts(spark, sf_tiny):
    counts = {r.report_name: r.row_count for r in pipelines.run_business_reports(spark, sf_tiny, _fresh("rep")).collect()}
    assert len(counts) == 10
    assert counts["hub_scorecard"] == jobs.hub_scorecard(spark, sf_tiny).count()
    assert counts["csat_segments"] == jobs.csat_segments(spark, sf_tiny).count()


def test_merge_is_idempotent(spark, sf_small):
    from fleetlens.operators.feed import ingest_order_feed, merge_order_feed
    from fleetlens.sources.tables import read_table

    ship = read_table(spark, sf_small, "shipments")
    lines = ingest_order_feed(read_table(spark, sf_small, "order_feed"))
    once = merge_order_feed(ship, lines)
    twice = merge_order_feed(once, lines)
    assert once.count() == twice.count()
    assert once.subtract(twice).isEmpty() and twice.subtract(once).isEmpty()
    assert once.groupBy("order_id").count().filter(F.col("count") > 1).isEmpty()


def test_the_analysis_run_computes_its_correlation_matrix_once(spark, sf_tiny):
    enriched = pipelines.build_enriched(spark, sf_tiny, _fresh("analysis"))
    results = pipelines.notebook_analyses(spark, sf_tiny, enriched)
    # Neither result reads the orders again.
    assert results["correlation_matrix"].inputFiles() == results["top_correlations"].inputFiles() == []
    assert results["correlation_matrix"].count() == 66 and results["top_correlations"].count() == 22
