"""History features on a hand-worked four-season table, plus the season laws."""

from pyspark.sql import functions as F

from peloton.operators import history as H


def season_rows(spark):
    # Seasons 2012, 2014, 2015, 2016 (no 2013).  Made-up riders A..D.
    rows = []
    n = 0

    def add(season, rider, points, rank="5"):
        nonlocal n
        n += 1
        rows.append((season, n, rider, rank, "Race", points))

    for s, p in ((2012, 5.0), (2014, 7.0), (2015, 11.0)):
        add(s, "A", p)
    add(2012, "B", 3.0)
    add(2014, "B", None, "DNF")
    add(2015, "B", 2.0)
    add(2012, "C", 4.0)
    add(2015, "C", 9.0)
    for r in "ABCD":
        add(2016, r, 1.0)
    return spark.createDataFrame(rows, "season int, source_row long, rider string, rank_raw string, "
                                       "race_name string, points double")


def test_position_history(spark):
    df = season_rows(spark)
    got = {r.rider: (r.sumres_1, r.sumres_2, r.sumres_3)
           for r in H.history_features(df).where(F.col("season") == 2016).collect()}
    assert got == {"A": (11.0, 7.0, 5.0), "B": (2.0, 0.0, 3.0)}


def test_history_without_requiring_all(spark):
    df = season_rows(spark)
    got = {r.rider: (r.sumres_1, r.sumres_2, r.sumres_3)
           for r in H.history_features(df, require_all=False).where(F.col("season") == 2016).collect()}
    assert got["C"] == (9.0, None, 4.0)
    assert got["D"] == (None, None, None)


def test_calendar_history_drops_everything_without_2013(spark):
    assert H.history_features(season_rows(spark), by="calendar").count() == 0


def test_later_seasons_never_change_earlier_rows(spark):
    df = season_rows(spark)
    full = H.history_features(df).where(F.col("season") <= 2016)
    extra = spark.createDataFrame([(2017, 999, "A", "1", "Race", 50.0)], df.schema)
    more = H.history_features(df.unionByName(extra)).where(F.col("season") <= 2016)
    assert sorted(full.collect()) == sorted(more.collect())


def test_totals_equal_matrix_row_sums(spark, sf_dir):
    from peloton.plans.inputs import results
    res = results(spark, sf_dir)
    season = 2017
    races = [r[0] for r in res.where(F.col("season") == season).select("race_name").distinct().collect()]
    matrix = H.points_matrix(res, season, races)
    sums = matrix.select("rider", sum(F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) for c in races).alias("t"))
    totals = H.season_totals(res.where(F.col("season") == season))
    joined = sums.join(totals, "rider", "full")
    assert joined.where(F.abs(F.col("t") - F.col("points")) > 1e-9).count() == 0
    assert joined.where(F.col("t").isNull() | F.col("points").isNull()).count() == 0


def test_matrix_is_widened_a_few_riders_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(H, "MATRIX_CELLS", 12)
    df = spark.createDataFrame([(2017, f"r{i}", race, p) for i in range(9) for race, p in (
        ("A", float(i)), ("A", 1.0), (f"`{i % 3}`", None), ("Z", 5.0))], "season int, rider string, race_name string, points double")
    matrix = H.points_matrix(df, 2017, ["A", "`0`", "`1`", "`2`"])
    assert matrix.columns == ["rider", "A", "`0`", "`1`", "`2`"]
    assert sorted(tuple(r) for r in matrix.collect()) == [
        (f"r{i}", i + 1.0, *(0.0 if i % 3 == k else None for k in range(3))) for i in range(9)]
    assert "pivotfirst" not in matrix._jdf.queryExecution().toString().lower()
