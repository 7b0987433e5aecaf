"""Column helpers: rounding, parsing, calendar, binning and distributed ranks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_columns
from fleetlens.functions.parsing import parse_day_first, parse_decimal_point, parse_flag, parse_score, parse_whole_number
from fleetlens.functions.ranking import global_positions, ntile_from_position, rank_by_value_counts
from fleetlens.functions.rounding import exact_mean, exact_ratio, round_half_even, round_half_up


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.575,), (1.015,), (2.5,), (0.125,)], "x double")
    even = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    # NumPy-style: scale, round half to even, unscale (binary values decide)
    assert even == [round(0.575 * 100) / 100, round(1.015 * 100) / 100, 2.5, 0.12]
    half_up = spark.range(1).select(
        round_half_up(exact_ratio(F.lit(1), F.lit(8), 100), 1).alias("a"),   # 12.5 -> 12.5
        round_half_up(exact_ratio(F.lit(1), F.lit(16), 100), 1).alias("b"),  # 6.25 -> 6.3
        round_half_up(exact_ratio(F.lit(1), F.lit(0), 100), 1).alias("c"),
    ).first()
    assert (half_up.a, half_up.b, half_up.c) == (12.5, 6.3, None)


def test_parse_day_first_dates(spark):
    cases = [
        ("03/04/2023", dt.datetime(2023, 4, 3)),
        ("3/4/2023", dt.datetime(2023, 4, 3)),
        ("01/07/2024 7:52:44", dt.datetime(2024, 7, 1, 7, 52, 44)),
        ("30/06/2024 23:23", dt.datetime(2024, 6, 30, 23, 23)),
        ("31/02/2024", None),
        ("2024-07-02", None),
        ("", None),
        ("1/7/2024 ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_day_first(F.col("s"))).collect()]
    assert got == [e for _, e in cases]
    assert dict(df.select(parse_day_first(F.col("s")).alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_a_date_text_is_searched_once_for_its_pattern_and_once_for_its_numbers(spark, capsys):
    spark.range(1).select(F.col("id").cast("string").alias("s")).select(parse_day_first(F.col("s"))).explain("codegen")
    assert capsys.readouterr().out.count(".matcher(") == 2


def test_parse_flags_scores_numbers(spark):
    df = spark.createDataFrame(
        [(" TRUE", "5", " 42 ", "12.5"), ("false ", "n/a", "", "20,45"), ("1", "0", "ORD-1", ""),
         ("N/A", "6", "7", ".5"), ("0", " 3", "x1", "-1.25")],
        "f string, c string, i string, h string")
    rows = df.select(parse_flag(F.col("f")), parse_score(F.col("c")), parse_whole_number(F.col("i")),
                     parse_decimal_point(F.col("h"))).collect()
    assert [tuple(r) for r in rows] == [
        (True, 5, 42, 12.5), (False, None, None, None), (True, None, None, None),
        (None, None, 7, 0.5), (False, 3, None, -1.25)]


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 2, 10, 0),), (dt.datetime(2023, 12, 31, 23, 59),)],
                               "order_date timestamp_ntz")
    rows = df.withColumns(calendar_columns("order_date")).collect()
    assert (rows[0].order_month_name, rows[0].order_dayofweek, rows[0].is_weekend, rows[0].order_quarter) == (
        "Mar", "Saturday", True, 1)
    assert (rows[1].order_year, rows[1].order_dayofweek, rows[1].is_weekend) == (2023, "Sunday", True)


def test_distributed_ranks_match_window_functions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([None, 1.5, 2.0, 2.0, 3.25, 4.0, 4.0]))
            for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, g string, v double").repartition(5)
    ranked = rank_by_value_counts(df, "v", "rk", partition_cols=["g"], descending=True, nulls_first=False)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("rk", F.rank().over(w))
    assert sorted(ranked.select("id", "rk").collect()) == sorted(expected.select("id", "rk").collect())

    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    pos = global_positions(df, order, "pos")
    total = pos.count()
    tiles = pos.select("id", ntile_from_position(F.col("pos"), F.lit(total), 4).alias("q"))
    expected_tiles = df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("q"))
    assert sorted(tiles.collect()) == sorted(expected_tiles.collect())
    assert sorted(r.pos for r in pos.collect()) == list(range(1, total + 1))


def test_ntile_small_counts(spark):
    for total in range(1, 12):
        df = spark.range(1, total + 1).withColumnRenamed("id", "p")
        got = [r[0] for r in df.orderBy("p").select(ntile_from_position(F.col("p"), F.lit(total), 4)).collect()]
        want = [r[0] for r in df.select(F.ntile(4).over(Window.orderBy("p"))).orderBy("p").collect()]
        assert sorted(got) == sorted(want)


def test_exact_mean_is_rounded_once(spark):
    # 2,000 scores of 1 and one of 2 average 1.00049975...
    scores = spark.range(2001).select(F.when(F.col("id") == 0, 2).otherwise(1).alias("score"))
    assert scores.agg(round_half_up(exact_mean(F.col("score"), 0), 3)).first()[0] == 1.0
