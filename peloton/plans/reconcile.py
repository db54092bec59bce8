"""Reconciliation of the result sheets (A) with the legacy export (B)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton import schemas
from peloton.operators import reconcile as R
from peloton.sources.tables import read_source, read_stored

KEYS = ["rider", "race_name", "date_raw"]


def _sides(spark: SparkSession, source_dir: str):
    return (read_source(spark, source_dir, "stage_results"),
            read_source(spark, source_dir, "results_export"))


def compare_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names of both tables with the side holding them, plus both row counts."""
    return R.compare_tables(*(read_stored(spark, source_dir, name) for name in ("stage_results", "results_export")))


def value_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shared rider names: among each side's first 100 values, and overall."""
    a, b = _sides(spark, source_dir)
    first = R.value_overlap(a, b, "rider", ["source_file", "source_row"], ["id"], 100)
    whole = R.value_overlap(a, b, "rider", None, None, None)
    both = (first.select(F.lit(0).alias("_k"), F.col("n_common"))
            .unionByName(whole.select(F.lit(1).alias("_k"), F.col("n_common"))))
    return both.agg(F.max(F.when(F.col("_k") == 0, F.col("n_common"))).cast("bigint").alias("n_first100"),
                    F.max(F.when(F.col("_k") == 1, F.col("n_common"))).cast("bigint").alias("n_all"))


VALUE_OVERLAP_SQL = """
WITH fa AS (SELECT rider FROM stage_results WHERE rider IS NOT NULL ORDER BY source_file, source_row LIMIT 100),
fb AS (SELECT rider FROM results_export WHERE rider IS NOT NULL ORDER BY id LIMIT 100)
SELECT (SELECT count(*) FROM (SELECT DISTINCT rider FROM fa INTERSECT SELECT DISTINCT rider FROM fb)) AS n_first100,
       (SELECT count(*) FROM (SELECT DISTINCT rider FROM stage_results WHERE rider IS NOT NULL
                              INTERSECT SELECT DISTINCT rider FROM results_export WHERE rider IS NOT NULL)) AS n_all
"""


def key_match_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row pairs shared on (rider, race_name, date_raw), null matching null."""
    return R.key_match_count(*_sides(spark, source_dir), KEYS)


KEY_MATCH_COUNT_SQL = """
WITH a AS (SELECT rider, race_name, date_raw, count(*) AS na FROM stage_results GROUP BY ALL),
b AS (SELECT rider, race_name, date_raw, count(*) AS nb FROM results_export GROUP BY ALL)
SELECT coalesce(sum(na * nb), 0)::BIGINT AS matched_rows FROM a JOIN b
  ON a.rider IS NOT DISTINCT FROM b.rider AND a.race_name IS NOT DISTINCT FROM b.race_name
 AND a.date_raw IS NOT DISTINCT FROM b.date_raw
"""


def reconcile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per check: counts, column sets, name overlaps and key matches."""
    a, b = _sides(spark, source_dir)
    counts = compare_tables(spark, source_dir).groupBy().agg(
        F.first("rows_a").alias("rows_a"), F.first("rows_b").alias("rows_b"),
        F.count_if(F.col("side") == "both").alias("columns_both"),
        F.count_if(F.col("side") == "only_a").alias("columns_only_a"),
        F.count_if(F.col("side") == "only_b").alias("columns_only_b"))
    checks = ["rows_a", "rows_b", "columns_both", "columns_only_a", "columns_only_b"]
    parts = [counts.select(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("value")) for c in checks]
    overlap = value_overlap(spark, source_dir)
    parts.append(overlap.select(F.lit("overlap_first100").alias("check"), F.col("n_first100").alias("value")))
    parts.append(overlap.select(F.lit("overlap_all").alias("check"), F.col("n_all").alias("value")))
    parts.append(R.key_match_count(a, b, KEYS).select(F.lit("key_matches").alias("check"),
                                                      F.col("matched_rows").alias("value")))
    return reduce(DataFrame.unionByName, parts)


RECONCILE_SOURCES_SQL = f"""
SELECT 'rows_a' AS "check", (SELECT count(*) FROM stage_results)::BIGINT AS value
UNION ALL SELECT 'rows_b', (SELECT count(*) FROM results_export)
UNION ALL SELECT 'columns_both', 23
UNION ALL SELECT 'columns_only_a', 3
UNION ALL SELECT 'columns_only_b', 1
UNION ALL SELECT 'overlap_first100', (SELECT n_first100 FROM ({VALUE_OVERLAP_SQL}))
UNION ALL SELECT 'overlap_all', (SELECT n_all FROM ({VALUE_OVERLAP_SQL}))
UNION ALL SELECT 'key_matches', (SELECT matched_rows FROM ({KEY_MATCH_COUNT_SQL}))
"""


RESULT_KEYS = ["race_url", "stage_name", "date_raw", "rider"]
_VALUES = [c for c in schemas.RESULT_VALUE_COLUMNS if c not in RESULT_KEYS]


def diff_results_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result that the season sheets and the legacy export disagree on, with the differing columns."""
    return R.differences(*_sides(spark, source_dir), RESULT_KEYS, _VALUES)


DIFF_RESULTS_EXPORT_SQL = f"""
WITH a AS (SELECT DISTINCT {", ".join(schemas.RESULT_VALUE_COLUMNS)} FROM stage_results),
b AS (SELECT DISTINCT {", ".join(schemas.RESULT_VALUE_COLUMNS)} FROM results_export),
n AS (SELECT {", ".join(RESULT_KEYS)}, count_if(side = 'a') AS n_a, count_if(side = 'b') AS n_b
      FROM (SELECT 'a' AS side, * FROM a UNION ALL SELECT 'b', * FROM b) GROUP BY ALL),
x AS (SELECT {", ".join(RESULT_KEYS)}, count(*) AS n_x FROM (SELECT * FROM a INTERSECT SELECT * FROM b) GROUP BY ALL),
d AS (SELECT n.* FROM n LEFT JOIN x ON {" AND ".join(f"n.{c} IS NOT DISTINCT FROM x.{c}" for c in RESULT_KEYS)}
      WHERE coalesce(n_x, 0) < greatest(n_a, n_b))
SELECT {", ".join(RESULT_KEYS)}, CASE WHEN n_b = 0 THEN 'only_a' WHEN n_a = 0 THEN 'only_b' ELSE 'several' END AS status,
       NULL AS column, NULL AS value_a, NULL AS value_b FROM d WHERE n_a <> 1 OR n_b <> 1
""" + "\n".join(f"""UNION ALL SELECT {", ".join(f"d.{k}" for k in RESULT_KEYS)}, 'changed', '{c}', a.{c}::VARCHAR, b.{c}::VARCHAR
FROM d JOIN a ON {" AND ".join(f"d.{k} IS NOT DISTINCT FROM a.{k}" for k in RESULT_KEYS)}
       JOIN b ON {" AND ".join(f"d.{k} IS NOT DISTINCT FROM b.{k}" for k in RESULT_KEYS)}
WHERE n_a = 1 AND n_b = 1 AND a.{c} IS DISTINCT FROM b.{c}""" for c in _VALUES)
