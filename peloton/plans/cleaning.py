"""Normalisation, encoding, validation and rider-attribute jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peloton import schemas
from peloton.functions import length_km, position, race_date, time_seconds
from peloton.operators import cleaning as C
from peloton.operators.copies import distinct_rows
from peloton.operators.riders import enrich_results as enrich, expand_attributes as expand
from peloton.plans.inputs import RESULTS_CTE, results, rider_infos, riders_expanded
from peloton.session import cut_lineage, work_dir
from peloton.sources import sinks
from peloton.sources.tables import read_source

_POS_SQL = "CASE WHEN regexp_full_match(rank_raw, '[0-9]+') THEN CAST(rank_raw AS INTEGER) END"


def filter_finishers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classified finishers only: rank text of ASCII digits; position as an int."""
    return C.filter_finishers(results(spark, source_dir)).select(
        "season", "source_row", "rank_raw", position().alias("position"))


FILTER_FINISHERS_SQL = f"""
WITH {RESULTS_CTE}
SELECT season, source_row, rank_raw, {_POS_SQL} AS position FROM r
WHERE regexp_full_match(rank_raw, '[0-9]+')
"""


def label_top_n(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finishers with top-30 and top-10 labels (class 1 = top finisher)."""
    pos = position()
    return C.filter_finishers(results(spark, source_dir)).select(
        "season", "source_row", pos.alias("position"),
        (pos <= 30).cast("int").alias("top30"), (pos <= 10).cast("int").alias("top10"))


LABEL_TOP_N_SQL = f"""
WITH {RESULTS_CTE}
SELECT season, source_row, {_POS_SQL} AS position,
       ({_POS_SQL} <= 30)::INTEGER AS top30, ({_POS_SQL} <= 10)::INTEGER AS top10
FROM r WHERE regexp_full_match(rank_raw, '[0-9]+')
"""


def normalize_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage length text to kilometres (first token as a number)."""
    return results(spark, source_dir).select("season", "source_row", "length_raw",
                                             length_km().alias("length_km"))


NORMALIZE_LENGTHS_SQL = f"""
WITH {RESULTS_CTE}
SELECT season, source_row, length_raw,
  CASE WHEN regexp_full_match(split_part(length_raw, ' ', 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       THEN TRY_CAST(split_part(length_raw, ' ', 1) AS DOUBLE) END AS length_km
FROM r
"""


def normalize_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result time text to seconds ('h:m:s' or 'm:s' after removing ',,')."""
    return results(spark, source_dir).select("season", "source_row", "time_raw",
                                             time_seconds().alias("time_sec"))


NORMALIZE_TIMES_SQL = f"""
WITH {RESULTS_CTE}, p AS (SELECT season, source_row, time_raw,
     string_split(replace(time_raw, ',,', ''), ':') AS parts FROM r)
SELECT season, source_row, time_raw,
  CASE WHEN len(list_filter(parts, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0 THEN NULL
       WHEN len(parts) = 3 THEN CAST(parts[1] AS BIGINT) * 3600 + CAST(parts[2] AS BIGINT) * 60 + CAST(parts[3] AS BIGINT)
       WHEN len(parts) = 2 THEN CAST(parts[1] AS BIGINT) * 60 + CAST(parts[2] AS BIGINT)
  END AS time_sec
FROM p
"""


def normalize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Race date text ('d MMMM yyyy') to a calendar date; bad text gives null."""
    return results(spark, source_dir).select("season", "source_row", "date_raw",
                                             race_date().alias("race_date"))


NORMALIZE_DATES_SQL = f"""
WITH {RESULTS_CTE}
SELECT season, source_row, date_raw,
  CASE WHEN regexp_full_match(date_raw, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
       THEN try_strptime(date_raw, '%d %B %Y')::DATE END AS race_date
FROM r
"""


def one_hot_stage_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage type indicators, alphabetically first level dropped (ITT, RR -> stage_type_RR)."""
    res = results(spark, source_dir)
    levels = C.distinct_levels(res, "stage_type")
    keep = ["`stage_type_" + v.replace("`", "``") + "`" for v in sorted(levels)[1:]]
    return C.one_hot(res, "stage_type", levels).select("season", "source_row", "stage_type", *keep)


ONE_HOT_STAGE_TYPE_SQL = f"""
WITH {RESULTS_CTE}
SELECT season, source_row, stage_type, coalesce((stage_type = 'RR')::INTEGER, 0) AS stage_type_RR FROM r
"""


def expand_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders' dictionary texts as one integer column per key."""
    cols = list(schemas.PPS_KEYS.values()) + list(schemas.RDR_KEYS.values())
    return expand(rider_infos(spark, source_dir), cast="bigint").select("source_row", *cols)


def _dict_sql(col: str, key: str) -> str:
    val = f"json_extract_string(TRY_CAST(replace({col}, '''', '\"') AS JSON), '$.\"{key}\"')"
    return f"CASE WHEN regexp_full_match({val}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({val}) AS BIGINT) END"


EXPAND_ATTRIBUTES_SQL = "SELECT source_row, " + ", ".join(
    [f"{_dict_sql('pps', k)} AS {c}" for k, c in schemas.PPS_KEYS.items()]
    + [f"{_dict_sql('rdr', k)} AS {c}" for k, c in schemas.RDR_KEYS.items()]) + " FROM rider_infos"


def enrich_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results joined to riders' expanded attributes by exact name (unmatched dropped)."""
    attrs = list(schemas.PPS_KEYS.values()) + list(schemas.RDR_KEYS.values())
    res = results(spark, source_dir).where(F.col("season").isNotNull())
    out = enrich(res, riders_expanded(spark, source_dir), ["birthdate", "height", "weight", *attrs])
    return out.select("season", "source_row", "rider", "birthdate", "gc", "height", "weight", *attrs)


ENRICH_RESULTS_SQL = f"""
WITH {RESULTS_CTE}, x AS (SELECT fullname, birthdate, height, weight, """ + ", ".join(
    [f"{_dict_sql('pps', k)}::DOUBLE AS {c}" for k, c in schemas.PPS_KEYS.items()]
    + [f"{_dict_sql('rdr', k)}::DOUBLE AS {c}" for k, c in schemas.RDR_KEYS.items()]) + """ FROM rider_infos)
SELECT r.season, r.source_row, r.rider, x.birthdate, r.gc, x.height, x.weight,
  x.pps_one_day, x.pps_gc, x.pps_time_trial, x.pps_sprint, x.pps_climber, x.rdr_pcs, x.rdr_uci, x.rdr_all_time
FROM r JOIN x ON x.fullname = r.rider WHERE r.season IS NOT NULL
"""


def deduplicate_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each identical result row; near-copies are kept."""
    return distinct_rows(read_source(spark, source_dir, "stage_results")).drop("copies")


DEDUPLICATE_RESULTS_SQL = "SELECT DISTINCT * FROM stage_results"


def validate_stage_results_to(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Flag each row's failed rules; write quarantine and clean tables; return rule counts.

    The quarantine keeps each failing row once with the rules it breaks and
    the number of copies it stands for; the clean table keeps one copy of
    every row that passes all format rules.
    """
    flagged = cut_lineage(C.flag_failures(read_source(spark, source_dir, "stage_results")))
    sinks.replace_table(flagged.where(F.size("failed_rules") > 0), f"{root}/quarantine")
    sinks.replace_table(flagged.where(F.size("failed_rules") == 0).drop("failed_rules", "copies"),
                        f"{root}/clean")
    return C.rule_counts(flagged)


def validate_stage_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure counts per format rule; failing rows go to a quarantine table."""
    return validate_stage_results_to(spark, source_dir, work_dir(spark, source_dir, "validated"))


VALIDATE_STAGE_RESULTS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(f.name for f in schemas.STAGE_RESULTS.fields)}) AS copy_no
           FROM stage_results),
f AS (SELECT
  rank_raw IS NULL OR NOT (regexp_full_match(rank_raw, '[0-9]+') OR rank_raw IN ('DNF', 'OTL', 'DNS', 'DSQ')) AS rank_invalid,
  NOT coalesce(regexp_full_match(date_raw, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}')
               AND try_strptime(date_raw, '%d %B %Y') IS NOT NULL, false) AS date_invalid,
  NOT coalesce(regexp_full_match(split_part(length_raw, ' ', 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false) AS length_invalid,
  time_raw IS NULL OR (time_raw <> '-' AND NOT (
    len(string_split(replace(time_raw, ',,', ''), ':')) IN (2, 3)
    AND len(list_filter(string_split(replace(time_raw, ',,', ''), ':'), lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) = 0
  )) AS time_invalid,
  rider IS NULL AS rider_missing,
  copy_no > 1 AS repeated_row
FROM c)
SELECT 'rank_invalid' AS rule, count_if(rank_invalid) AS n_rows FROM f
UNION ALL SELECT 'date_invalid', count_if(date_invalid) FROM f
UNION ALL SELECT 'length_invalid', count_if(length_invalid) FROM f
UNION ALL SELECT 'time_invalid', count_if(time_invalid) FROM f
UNION ALL SELECT 'rider_missing', count_if(rider_missing) FROM f
UNION ALL SELECT 'repeated_row', count_if(repeated_row) FROM f
"""


def impute_rider_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider height and weight with placeholders replaced by the median of known values."""
    return C.impute_median(rider_infos(spark, source_dir), ["height", "weight"], "source_row")


IMPUTE_RIDER_MEASURES_SQL = """
WITH m AS (SELECT (SELECT median(height) FROM rider_infos WHERE height > 0) AS mh,
                  (SELECT median(weight) FROM rider_infos WHERE weight > 0) AS mw)
SELECT source_row,
  CASE WHEN (height IS NULL OR height <= 0) AND mh IS NOT NULL THEN mh ELSE height END AS height,
  CASE WHEN (weight IS NULL OR weight <= 0) AND mw IS NOT NULL THEN mw ELSE weight END AS weight,
  ((height IS NULL OR height <= 0) AND mh IS NOT NULL) AS height_imputed,
  ((weight IS NULL OR weight <= 0) AND mw IS NOT NULL) AS weight_imputed
FROM rider_infos, m
"""


def unmatched_rider_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result names matching no rider exactly, with their match after normalising text."""
    return C.unmatched_names(read_source(spark, source_dir, "stage_results"),
                             rider_infos(spark, source_dir))
