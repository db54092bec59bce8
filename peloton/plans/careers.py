"""Jobs on stages and riders' careers, each beside its reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peloton.operators import form, identity
from peloton.plans.inputs import RESULTS_CTE, results, rider_infos
from peloton.session import cut_lineage, new_folder

_DATE = """CASE WHEN regexp_full_match(date_raw, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}')
       THEN try_strptime(date_raw, '%d %B %Y')::DATE END"""
_PARTS = "string_split(replace(time_raw, ',,', ''), ':')"
_SECONDS = f"""CASE WHEN len(list_filter({_PARTS}, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0 THEN NULL
       WHEN len({_PARTS}) = 3 THEN {_PARTS}[1]::BIGINT * 3600 + {_PARTS}[2]::BIGINT * 60 + {_PARTS}[3]::BIGINT
       WHEN len({_PARTS}) = 2 THEN {_PARTS}[1]::BIGINT * 60 + {_PARTS}[2]::BIGINT END"""
_STARTS_CTE = f"""{RESULTS_CTE},
d AS (SELECT DISTINCT ON (source_file, source_row) *, {_DATE} AS race_date, {_SECONDS} AS time_sec,
      CASE WHEN regexp_full_match(rank_raw, '[0-9]+') THEN rank_raw::INTEGER END AS position
      FROM r WHERE season IS NOT NULL)"""
_STAGES_CTE = f"""{_STARTS_CTE},
st AS (SELECT season, race_name, stage_name, date_raw, count_if(rank_raw IS DISTINCT FROM 'DNS') AS n_starts,
         quantile_cont(CASE WHEN position = 1 THEN 0 WHEN position IS NOT NULL THEN time_sec END, 0.75)
         - quantile_cont(CASE WHEN position = 1 THEN 0 WHEN position IS NOT NULL THEN time_sec END, 0.25) AS gap_spread,
         count(*) FILTER (rank_raw = 'DNF') / nullif(count_if(rank_raw IS DISTINCT FROM 'DNS'), 0) AS abandon_share,
         count(*) FILTER (stage_type = 'ITT') > 0 AS time_trial
       FROM d WHERE race_name IS NOT NULL AND stage_name IS NOT NULL AND date_raw IS NOT NULL
       GROUP BY ALL HAVING count(*) FILTER (length_raw = '0 km') = 0)"""


def _seasoned(spark: SparkSession, source_dir: str) -> DataFrame:
    return results(spark, source_dir).where("season IS NOT NULL")


def race_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """How hard each stage was for its season, from finishing gaps and abandons."""
    return form.race_difficulty(_seasoned(spark, source_dir))


RACE_DIFFICULTY_SQL = f"""
WITH {_STAGES_CTE}
SELECT season, race_name, stage_name, date_raw, n_starts, gap_spread, abandon_share,
  CASE WHEN gap_spread IS NOT NULL AND abandon_share IS NOT NULL THEN (
    percent_rank() OVER (PARTITION BY season, gap_spread IS NULL ORDER BY gap_spread)
    + percent_rank() OVER (PARTITION BY season, abandon_share IS NULL ORDER BY abandon_share)) / 2 END AS difficulty
FROM st
"""


def rider_form_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean place over a rider's last ten starts, at every start, and its change since the season before."""
    return form.form_trend(_seasoned(spark, source_dir))


RIDER_FORM_TREND_SQL = f"""
WITH {_STARTS_CTE},
f AS (SELECT *, avg(position) OVER w AS form, count(position) OVER w AS n_placed,
        row_number() OVER (PARTITION BY rider, season ORDER BY race_date DESC, source_row DESC) AS from_last
      FROM d WHERE race_date IS NOT NULL AND rank_raw IS DISTINCT FROM 'DNS'
      WINDOW w AS (PARTITION BY rider ORDER BY race_date, season, source_row ROWS 9 PRECEDING)),
l AS (SELECT rider, season, lag(form) OVER (PARTITION BY rider ORDER BY season) AS before FROM f WHERE from_last = 1)
SELECT season, source_row, rider, race_date, position, form, n_placed::INTEGER AS n_placed,
       form - before AS season_change
FROM f JOIN l USING (rider, season)
"""


def team_rider_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rider's teams in order, with starts and points for each."""
    return form.team_history(_seasoned(spark, source_dir))


TEAM_RIDER_HISTORY_SQL = f"""
WITH {_STARTS_CTE},
t AS (SELECT rider, season, team, count_if(rank_raw IS DISTINCT FROM 'DNS') AS starts,
        coalesce(sum(points), 0) AS points, min(race_date) AS first_race
      FROM d WHERE rider IS NOT NULL AND team IS NOT NULL GROUP BY ALL)
SELECT rider, season, team, row_number() OVER (PARTITION BY rider ORDER BY season, first_race NULLS LAST, team) AS seq,
  starts, points,
  row_number() OVER (PARTITION BY rider, team ORDER BY season, first_race NULLS LAST, team) = 1 AS new_team
FROM t
"""


def rider_speciality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How riders do in time trials and on hard and easy road stages."""
    return form.speciality_profile(_seasoned(spark, source_dir))


RIDER_SPECIALITY_PROFILE_SQL = f"""
WITH {_STAGES_CTE},
m AS (SELECT season, median(gap_spread) AS middle FROM st WHERE NOT time_trial GROUP BY season),
k AS (SELECT st.*, CASE WHEN time_trial THEN 'time_trial' WHEN gap_spread > middle THEN 'hard'
        WHEN gap_spread IS NOT NULL THEN 'easy' END AS kind FROM st LEFT JOIN m USING (season)),
b AS (SELECT d.rider, kind, count(*) OVER s AS n, percent_rank() OVER (s ORDER BY position DESC) AS beaten
      FROM d JOIN k USING (season, race_name, stage_name, date_raw) WHERE position IS NOT NULL AND kind IS NOT NULL
      WINDOW s AS (PARTITION BY season, race_name, stage_name, date_raw))
SELECT rider, kind, count(*) AS n_finishes, avg(beaten) AS mean_beaten FROM b WHERE n > 1 GROUP BY ALL
"""


def resolve_rider_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every result row with the one rider it belongs to, if that can be told; a report lies beside the table."""
    linked = cut_lineage(identity.resolve_riders(results(spark, source_dir), rider_infos(spark, source_dir)))
    identity.link_report(linked).write.parquet(new_folder(spark, source_dir, "identity_report"))
    return linked


RESOLVE_RIDER_IDENTITY_SQL = f"""
WITH {RESULTS_CTE},
k AS (SELECT DISTINCT md5(fullname || '_' || birthdate) AS id, TRY_CAST(left(birthdate, 4) AS INTEGER) AS year,
        lower(trim(regexp_replace(nfc_normalize(fullname), '\\s+', ' ', 'g'))) AS name FROM rider_infos),
n AS (SELECT *, row_number() OVER () AS i, lower(trim(regexp_replace(nfc_normalize(rider), '\\s+', ' ', 'g'))) AS name
      FROM r),
c AS (SELECT n.i, count(k.id) AS n_candidates, min(k.id) AS one,
        count(k.id) FILTER (WHERE season - year IN (age, age + 1)) AS n_fit,
        min(k.id) FILTER (WHERE season - year IN (age, age + 1)) AS fit
      FROM n LEFT JOIN k USING (name) GROUP BY n.i)
SELECT season, source_row, rider, n_candidates::INTEGER AS n_candidates,
       CASE WHEN n_candidates = 1 THEN one WHEN n_fit = 1 THEN fit END AS rider_id
FROM n JOIN c USING (i)
"""
