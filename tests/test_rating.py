"""Form ratings: stages are told apart by a short digest."""

from pyspark.sql import functions as F

from peloton.operators.rating import actual_scores, elo_ratings, stage_id


def test_stages_are_matched_by_digest(spark):
    rows = spark.createDataFrame([  # the first two stages differ only in where their texts are cut
        (2017, "A", 1, "race/a", "b", "1 May"), (2017, "B", 2, "race/a", "b", "1 May"),
        (2017, "B", 1, "race/", "ab", "1 May"), (2017, "A", 2, "race/", "ab", "1 May"),
        (2017, "C", 1, None, "b", "1 May"), (2017, "D", 2, None, "b", "1 May"),
    ], "season int, rider string, position int, race_url string, stage_url string, date_raw string")
    finishers = rows.select("season", "rider", "position", stage_id().alias("stage"))
    scored = actual_scores(finishers, "season")
    assert scored.columns == ["season", "rider", "stage", "n", "actual"]
    assert scored.agg(F.max(F.length("stage"))).first()[0] == 16
    assert sorted((r.rider, r.n, r.actual) for r in scored.collect()) == [
        ("A", 2, 0.0), ("A", 2, 1.0), ("B", 2, 0.0), ("B", 2, 1.0)]
    found = {r.rider: (r.stages, r.rating_after) for r in elo_ratings(finishers, [2017]).collect()}
    assert found == {"A": (2, 1500.0), "B": (2, 1500.0)}
