"""Shared fixtures: one local Spark session and DuckDB views over the source tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCES = ["stage_results", "rider_infos", "rider_urls", "team_urls", "results_export", "rider_snapshots"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from peloton.session import RECOMMENDED_CONF

    scratch = tempfile.mkdtemp(prefix="peloton-test-")
    builder = SparkSession.builder
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (builder.master("local[4]")
               .appName("peloton-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return data_dir("sf0.01")


def duck(source_dir: str):
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canon(rows, digits=6):
    """Rows as a sorted list of tuples with floats rounded, order-insensitive."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, con, sql, digits=6):
    got = canon([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want = canon(rel.fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    for g, w in zip(got, want):
        assert g == w, (g, w)
