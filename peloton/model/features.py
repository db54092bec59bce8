"""The model table: finishers with rider attributes, history and a top-n label.

Season totals are taken over *all* raw result rows before any join or
filter (a shared rider name must not multiply points).  Rows are then
restricted to finishers of the fourth present season onwards, matched to
riders by exact name, given their three lags, and kept only when every
output column is present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peloton import schemas
from peloton.functions import half_precision, is_plain_number, length_km, position, rider_key
from peloton.operators import history as H
from peloton.operators.riders import enrich_results, expand_attributes

KEY_COLUMNS = ["season", "source_row", "rider_id"]
RIDER_ATTRS = ["height", "weight"] + list(schemas.PPS_KEYS.values()) + list(schemas.RDR_KEYS.values())
SEASON_AHEAD_FEATURES = ["age", "length_km", *RIDER_ATTRS, "sumres_1", "sumres_2", "sumres_3", "stage_type_rr"]


def training_rows(results: DataFrame, riders_expanded: DataFrame, n: int = 30,
                  keep: list[str] | None = None, seasons: list[int] | None = None) -> DataFrame:
    """(season, source_row, rider_id, label, 17 features) plus any ``keep`` columns.

    ``results`` carries ``season``; ``riders_expanded`` carries rider_id,
    fullname and the expanded dictionary values as doubles.
    """
    joined = enrich_results(_finishers(results, seasons), riders_expanded, ["rider_id", *RIDER_ATTRS])
    return _model_rows(joined, n, schemas.FEATURES, keep or [])


def season_ahead_rows(results: DataFrame, snapshots: DataFrame, n: int = 10) -> DataFrame:
    """As :func:`training_rows`, with every feature as it stood before the season began.

    Rider attributes come from the rider's last snapshot of earlier years, and
    the race standing, known only afterwards, is no feature.
    """
    seasons = H.season_list(results)
    known = expand_attributes(as_of_season(snapshots, seasons))
    side = known.select(F.col("fullname").alias("rider"), "season", "rider_id", *RIDER_ATTRS)
    return _model_rows(_finishers(results, seasons).join(side, ["rider", "season"]), n, SEASON_AHEAD_FEATURES, [])


def as_of_season(snapshots: DataFrame, seasons: list[int]) -> DataFrame:
    """Per rider and season, the last snapshot captured before that season's first day.

    A snapshot holds from the year after its capture until the year of the next one.
    """
    rider = ["fullname", "birthdate"]
    values = F.struct("height", "weight", "pps", "rdr")
    yearly = snapshots.groupBy(*rider, F.year("captured_on").alias("_year")).agg(
        F.max_by(values, F.struct("captured_on", "snapshot_id")).alias("_s"))
    until = F.lead("_year").over(Window.partitionBy(*rider).orderBy("_year"))
    held = yearly.withColumn("_until", until).withColumn("season", F.explode(F.filter(
        F.array(*map(F.lit, seasons)).cast("array<int>"),
        lambda s: (s > F.col("_year")) & (F.col("_until").isNull() | (s <= F.col("_until"))))))
    return held.select(rider_key().alias("rider_id"), "fullname", "season", "_s.*")


def _finishers(results: DataFrame, seasons: list[int] | None) -> DataFrame:
    return H.history_features(results.where(F.col("rider").isNotNull()), seasons=seasons).where(
        is_plain_number("rank_raw"))


def _model_rows(joined: DataFrame, n: int, features: list[str], keep: list[str]) -> DataFrame:
    """Label and features of finishers with rider attributes and history, where all are known."""
    values = {
        "length_km": length_km("length_raw"),
        "stage_type_rr": F.coalesce((F.col("stage_type") == "RR").cast("double"), F.lit(0.0)),
    }
    table = joined.select(
        *KEY_COLUMNS, (position("rank_raw") <= n).cast("int").alias("label"),
        *[values.get(c, F.col(c).cast("double")).alias(c) for c in features], *keep)
    complete = F.lit(True)
    for c in KEY_COLUMNS + ["label"] + features:
        complete = complete & F.col(c).isNotNull()
    return table.where(complete)


def half_precision_features(table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Round every feature to the nearest binary16 value; keys and label unchanged."""
    features = features or schemas.FEATURES
    return table.select(*[half_precision(c).alias(c) if c in features else F.col(c) for c in table.columns])
