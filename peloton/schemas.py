"""Explicit schemas of the source sheets and canonical column lists.

Sources are always read with these schemas, never with type inference, so a
sheet whose layout drifts fails loudly instead of being silently re-typed.
"""

from pyspark.sql import types as T

STAGE_RESULTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("rank_raw", T.StringType()),
    T.StructField("gc", T.DoubleType()),
    T.StructField("timelag_raw", T.StringType()),
    T.StructField("bib", T.StringType()),
    T.StructField("rider", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("uci_points", T.DoubleType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("time_raw", T.StringType()),
    T.StructField("circuit", T.LongType()),
    T.StructField("race_name", T.StringType()),
    T.StructField("stage_name", T.StringType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("stage_type", T.StringType()),
    T.StructField("start_town", T.StringType()),
    T.StructField("finish_town", T.StringType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("stage_number", T.LongType()),
    T.StructField("length_raw", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("race_url", T.StringType()),
    T.StructField("stage_url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

RIDER_INFOS = T.StructType([
    T.StructField("source_row", T.LongType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("birthdate", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("rider_url", T.StringType()),
    T.StructField("pps", T.StringType()),
    T.StructField("rdr", T.StringType()),
])

RIDER_URLS = T.StructType([
    T.StructField("source_row", T.LongType()),
    T.StructField("rider_name", T.StringType()),
    T.StructField("rider_url", T.StringType()),
])

TEAM_URLS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("team_url", T.StringType()),
])

# The legacy export: result columns from rank_raw to stage_url behind a row id.
RESULTS_EXPORT = T.StructType(
    [T.StructField("id", T.LongType())]
    + [f for f in STAGE_RESULTS.fields
       if f.name not in ("source_file", "source_row", "scraped_at")]
)

# Captures of the rider sheet over the years.
RIDER_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("captured_on", T.DateType()),
    T.StructField("fullname", T.StringType()),
    T.StructField("birthdate", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("pps", T.StringType()),
    T.StructField("rdr", T.StringType()),
])

SOURCES = {
    "stage_results": STAGE_RESULTS,
    "rider_infos": RIDER_INFOS,
    "rider_urls": RIDER_URLS,
    "team_urls": TEAM_URLS,
    "results_export": RESULTS_EXPORT,
    "rider_snapshots": RIDER_SNAPSHOTS,
}

# Result columns carried unchanged into the warehouse race_results table.
RESULT_VALUE_COLUMNS = [f.name for f in STAGE_RESULTS.fields
                        if f.name not in ("source_file", "source_row", "scraped_at")]

# Headers of the season sheets as CSV files, in the order of RESULT_VALUE_COLUMNS.
SHEET_HEADERS = ["Rnk", "GC", "Timelag", "BiB", "Rider", "Age", "Team", "UCI", "Pnt", "Time", "Circuit", "Race_Name",
                 "Stage_Name", "Date", "Stage_Type", "Start", "Finish", "Race_ID", "Stage#", "Length", "Category",
                 "Race_url", "Stage_url"]

# Dictionary keys of the rider sheet and the columns they expand into.
PPS_KEYS = {
    "One day races": "pps_one_day",
    "GC": "pps_gc",
    "Time trial": "pps_time_trial",
    "Sprint": "pps_sprint",
    "Climber": "pps_climber",
}
RDR_KEYS = {
    "PCS Ranking": "rdr_pcs",
    "UCI World Ranking": "rdr_uci",
    "Specials | All Time Ranking": "rdr_all_time",
}

# The seventeen model predictors, in model order.
FEATURES = [
    "gc", "age", "length_km", "height", "weight",
    "pps_one_day", "pps_gc", "pps_time_trial", "pps_sprint", "pps_climber",
    "rdr_pcs", "rdr_uci", "rdr_all_time",
    "sumres_1", "sumres_2", "sumres_3", "stage_type_rr",
]

# Status codes a rank cell may hold instead of a place.
RANK_STATUS_CODES = ["DNF", "OTL", "DNS", "DSQ"]
