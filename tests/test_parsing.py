"""Text parsers, keys and half-precision rounding on small hand-built rows."""

import numpy as np

from peloton.functions import (half_precision, is_plain_number, length_km, position, race_date,
                               rider_key, season_of, time_seconds)
from peloton.operators.riders import expand_attributes


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_times(spark):
    cases = {"4:33:40": 16420, ",,0:00": 0, ",,0:03": 3, "+0:04": 4, "1:75": 135, "-1:30": -30,
             "-": None, "": None, None: None, "45": None, "1:": None, "1:2:3:4": None, "0:12.5": None,
             ",,1:02:03": 3723, "a:b": None}
    rows = one_col(spark, list(cases)).select("x", time_seconds("x").alias("t")).collect()
    assert {r.x: r.t for r in rows} == cases


def test_dates(spark):
    import datetime as dt
    cases = {"05 September 2021": dt.date(2021, 9, 5), "5 September 2021": dt.date(2021, 9, 5),
             "5 May 2021": dt.date(2021, 5, 5), "31 February 2021": None, "unknown": None, None: None,
             "5 Sep 2021": None, "5 September 21": None, "123 May 2021": None}
    rows = one_col(spark, list(cases)).select("x", race_date("x").alias("d")).collect()
    assert {r.x: r.d for r in rows} == cases


def test_lengths(spark):
    cases = {"149 km": 149.0, "0 km": 0.0, "13.8 km": 13.8, "km": None, "": None, None: None,
             "abc km": None, "12,5 km": None}
    rows = one_col(spark, list(cases)).select("x", length_km("x").alias("k")).collect()
    assert {r.x: r.k for r in rows} == cases


def test_rank_digits(spark):
    cases = {"30": (True, 30), "31": (True, 31), "DNF": (False, None), "OTL": (False, None),
             "-3": (False, None), "1.5": (False, None), " 4": (False, None), None: (False, None),
             "007": (True, 7), "": (False, None)}
    rows = one_col(spark, list(cases)).select("x", is_plain_number("x").alias("ok"),
                                              position("x").alias("p")).collect()
    assert {r.x: (r.ok, r.p) for r in rows} == cases


def test_season_from_sheet_name(spark):
    cases = {"Results2017CatWT.csv": 2017, "Results2012CatWT.csv": 2012, "notes.csv": None, None: None}
    rows = one_col(spark, list(cases)).select("x", season_of("x").alias("s")).collect()
    assert {r.x: r.s for r in rows} == cases


def test_rider_key(spark):
    import unicodedata
    composed = "MÜLLER Zoë"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(composed, "1990-01-02"), (decomposed, "1990-01-02"), (None, "1990-01-02"),
                                (composed, None)], "fullname string, birthdate string")
    keys = [r[0] for r in df.select(rider_key()).collect()]
    assert keys[0] == "7f60052d99d9115a1f8a6fa1aca25b94"
    assert keys[1] != keys[0] and keys[1] is not None
    assert keys[2] is None and keys[3] is None


def test_half_precision_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(rng.uniform(-70000, 70000, 3000)) + list(rng.uniform(-3, 3, 2000)) \
        + list(np.exp(rng.uniform(-25, 11, 2000))) \
        + [0.0, -0.0, 2049.0, 6414.0, 0.1, 65504.0, 65519.0, 65520.0, -65520.0, 2.0 ** -24, 2.0 ** -25,
           3 * 2.0 ** -25, 1024.0, 2048.0, 4096.0, 0.5, 1e-9]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = [r[0] for r in df.select(half_precision("x")).collect()]
    with np.errstate(over="ignore"):
        want = np.asarray(values, dtype=np.float64).astype(np.float16).astype(np.float64)
    for v, g, w in zip(values, got, want):
        assert g == w or (np.isinf(g) and np.isinf(w) and np.sign(g) == np.sign(w)), (v, g, w)


def test_half_precision_examples(spark):
    df = spark.createDataFrame([(2049.0,), (6414.0,), (0.1,), (0.0,), (70000.0,), (-70000.0,)], "x double")
    got = [r[0] for r in df.select(half_precision("x")).collect()]
    assert got[:4] == [2048.0, 6416.0, 0.0999755859375, 0.0]
    assert got[4] == float("inf") and got[5] == float("-inf")


def test_dictionary_expansion(spark):
    # Made-up rider attribute texts, including malformed ones.
    rows = [
        (1, "{'One day races': '3344', 'GC': '1220', 'Time trial': '292', 'Sprint': '2098', 'Climber': '2071'}",
         "{'PCS Ranking': '1336', 'UCI World Ranking': '690', 'Specials | All Time Ranking': '2145'}"),
        (2, "{}", "{'Specials | All Time Ranking': '1462'}"),
        (3, None, "{'PCS Ranking': '12"),
        (4, "{'One day races': 'abc', 'GC': '1.5'}", "{'specials | all time ranking': '5'}"),
    ]
    df = spark.createDataFrame(rows, "source_row long, pps string, rdr string")
    out = {r.source_row: r for r in expand_attributes(df, cast="bigint").collect()}
    assert (out[1].pps_one_day, out[1].pps_gc, out[1].pps_climber, out[1].rdr_all_time) == (3344, 1220, 2071, 2145)
    assert out[2].pps_gc is None and out[2].rdr_pcs is None and out[2].rdr_all_time == 1462
    assert out[3].pps_one_day is None and out[3].rdr_pcs is None
    assert out[4].pps_one_day is None and out[4].pps_gc is None and out[4].rdr_all_time is None


def test_parsers_plan_has_no_python(spark):
    df = one_col(spark, ["4:33:40"]).select(time_seconds("x"), race_date("x"), length_km("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_with_a_final_newline_is_no_number_or_time(spark):
    from pyspark.sql import functions as F

    from peloton import functions as P

    row = spark.range(1).select(P.position(F.lit("12\n")), P.length_km(F.lit("149\n")),
                                P.time_seconds(F.lit("0:03\n"))).first()
    assert list(row) == [None, None, None]
