"""CSV folders: differing layouts, odd text and broken files."""

import pytest
from pyspark.sql import types as T
from peloton.plans.profiling import summarize_csv_folder
from peloton.sources.tables import union_by_name


def write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(folder)


def test_folder_summary(spark, tmp_path):
    folder = write(tmp_path / "in", {"a.csv": ",team,x\n0,X,1\n1,X,\n", "b/b.csv": ",Team,x\n0,Y,2.5\n",
                                     "c.csv": ",x\n0,1,2\n"})  # the last one is broken
    found = summarize_csv_folder(spark, folder, str(tmp_path / "out"))
    assert {tuple(r) for r in found.collect()} == {
        ("Unnamed: 0", "bigint", 2, 3, None), ("team", "string", 1, 2, 1), ("Team", "string", 1, 1, 1),
        ("x", "double", 2, 2, None)}


def test_stacked_tables_widen_clashing_types(spark):
    a = spark.createDataFrame([(1, 2, 3)], "x int, y int, Name long")
    b = spark.createDataFrame([("t", 2.5, "n")], "x string, y double, name string")
    found = union_by_name([a, b])
    assert found.columns == ["x", "y", "Name_2", "name"]
    assert {tuple(r) for r in found.collect()} == {("1", 2.0, 3, None), ("t", 2.5, None, "n")}
