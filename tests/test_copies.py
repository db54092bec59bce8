"""Distinct rows with the number of their copies."""

import pytest

from peloton.operators.copies import distinct_rows


@pytest.mark.parametrize("max_sent", [0, 100])
def test_copies_are_counted_and_other_rows_kept(spark, max_sent):
    rows = [("x", None, 0.0), ("x", None, -0.0), (None, "x", 0.0), (None, None, None), (None, None, None), ("y", "z", 1.5)]
    df = spark.createDataFrame(rows, "`a.b` string, c string, d double")
    found = distinct_rows(df, max_sent=max_sent)
    assert found.columns == ["a.b", "c", "d", "copies"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("x", None, 0.0, 2), (None, "x", 0.0, 1), (None, None, None, 2), ("y", "z", 1.5, 1)], key=str)


def test_rows_without_copies_are_not_shuffled(spark, tmp_path):
    from peloton.plans.cleaning import deduplicate_results
    from peloton import schemas

    names = schemas.STAGE_RESULTS.names
    rows = [tuple({"source_file": "Results2017.csv", "source_row": i}.get(n) for n in names) for i in [*range(500), 500, 500]]
    spark.createDataFrame(rows, schemas.STAGE_RESULTS).coalesce(1).write.parquet(f"{tmp_path}/stage_results.parquet")
    found = [r.source_row for r in deduplicate_results(spark, str(tmp_path)).collect()]
    assert found == [*range(501)]  # still in the order of the file
