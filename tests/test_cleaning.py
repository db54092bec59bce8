"""Validation rules, de-duplication, imputation and name matching."""

import unicodedata


from peloton.operators.riders import expand_dictionary
from peloton import schemas
from peloton.operators import cleaning as C


def result_row(**kw):
    base = {f.name: None for f in schemas.STAGE_RESULTS.fields}
    base.update(source_file="Results2017CatWT.csv", source_row=1, rank_raw="1", rider="A",
                date_raw="5 May 2017", length_raw="100 km", time_raw="4:00:00", race_name="R")
    base.update(kw)
    return tuple(base[f.name] for f in schemas.STAGE_RESULTS.fields)


def test_validation_rules(spark):
    rows = [result_row(), result_row(), result_row(source_row=2, rank_raw="DSQ", time_raw="-"),
            result_row(source_row=3, rank_raw="X", date_raw="31 February 2017", length_raw="km",
                       time_raw="1:2:3:4", rider=None),
            result_row(source_row=4, rank_raw=None, time_raw=None)]
    df = spark.createDataFrame(rows, schemas.STAGE_RESULTS)
    got = {r.rule: r.n_rows for r in C.rule_counts(C.flag_failures(df)).collect()}
    assert got == {"rank_invalid": 2, "date_invalid": 1, "length_invalid": 1, "time_invalid": 2,
                   "rider_missing": 1, "repeated_row": 1}


def test_impute_median(spark):
    df = spark.createDataFrame([(1, 1.7, 0.0), (2, 0.0, 60.0), (3, None, 70.0), (4, 1.9, None), (5, 1.8, 65.0)],
                               "source_row long, height double, weight double")
    got = {r.source_row: r for r in C.impute_median(df, ["height", "weight"], "source_row").collect()}
    assert (got[2].height, got[2].height_imputed) == (1.8, True)
    assert (got[1].weight, got[1].weight_imputed) == (65.0, True)
    assert (got[5].height, got[5].height_imputed) == (1.8, False)
    empty = spark.createDataFrame([(1, 0.0, None)], "source_row long, height double, weight double")
    r = C.impute_median(empty, ["height", "weight"], "source_row").first()
    assert (r.height, r.height_imputed, r.weight, r.weight_imputed) == (0.0, False, None, False)


def test_unmatched_names(spark):
    # Made-up names: a decomposed accent, a trailing space, lower-case surname, and a shared form.
    full = "MÜLLER Zoë"
    results = spark.createDataFrame(
        [(full,), (unicodedata.normalize("NFD", full),), ("MÜLLER Zoë ",), ("müller  zoë",),
         ("NOBODY Here",), ("SAME Name",), (None,)], "rider string")
    riders = spark.createDataFrame([(full,), ("SAME name",), ("SAME NAME",)], "fullname string")
    got = {r.rider: (r.n_rows, r.n_candidates, r.candidate) for r in C.unmatched_names(results, riders).collect()}
    assert full not in got
    assert got[unicodedata.normalize("NFD", full)] == (1, 1, full)
    assert got["MÜLLER Zoë "] == (1, 1, full)
    assert got["müller  zoë"] == (1, 1, full)
    assert got["NOBODY Here"] == (1, 0, None)
    assert got["SAME Name"] == (1, 2, None)


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([("RR",), ("ITT",), (None,), ("TTT",)], "t string")
    out = C.one_hot(df, "t", C.distinct_levels(df, "t"))
    assert out.columns == ["t", "t_RR", "t_TTT"]
    assert [tuple(r) for r in out.collect()] == [("RR", 1, 0), ("ITT", 0, 0), (None, 0, 0), ("TTT", 0, 1)]


def test_keys_seen_anywhere_become_columns(spark):
    texts = ["{'GC': '7'}", "{'New key': 'x|y', 'gc': '1'}", "{'cut': '", "{}", None]  # made-up dictionaries
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, pps string")
    found = expand_dictionary(df, "pps")
    assert found.columns == ["i", "pps", "pps_GC", "pps_New key", "pps_gc_2"]
    assert [tuple(r)[2:] for r in found.orderBy("i").collect()] == [
        ("7", None, None), (None, "x|y", "1"), *[(None, None, None)] * 3]
    assert expand_dictionary(df, "pps", ["New key"]).columns == ["i", "pps", "pps_New key"]
