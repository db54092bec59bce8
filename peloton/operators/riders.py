"""Rider keys, dictionary expansion and the result-to-rider joins.

Results name riders by the printed full name.  All joins match that text
exactly (case, white space and accent composition matter); a shared name
fans a result row out to every rider carrying it.  The rider table is small
relative to results but grows with them, so no join here forces a broadcast:
adaptive execution switches to a broadcast hash join at run time when the
materialised rider side is under the configured threshold and otherwise
keeps a sort-merge join (with skew splitting for hot names).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peloton import schemas
from peloton.functions import dict_value, rider_key
from peloton.functions.parsing import parse_dict

# Names shared by several riders that may be broadcast: a few megabytes.
SHARED_NAMES = 50_000


def riders_table(rider_infos: DataFrame) -> DataFrame:
    """The keyed riders table: rider_id first, sheet values unchanged."""
    return rider_infos.select(
        rider_key("fullname", "birthdate").alias("rider_id"),
        "fullname", F.col("team").alias("current_team"), "birthdate", "country",
        "height", "weight", "rider_url", "pps", "rdr")


def expand_attributes(df: DataFrame, cast: str = "double", pps: str = "pps",
                      rdr: str = "rdr") -> DataFrame:
    """Add one typed column per dictionary key of the rider sheet.

    Each dictionary text is parsed once into a string map; absent keys,
    ``{}``, null or malformed text and non-integer values give null.
    """
    parsed = df.withColumn("_pps", parse_dict(pps)).withColumn("_rdr", parse_dict(rdr))
    cols = [dict_value(F.col("_pps"), k, cast).alias(c) for k, c in schemas.PPS_KEYS.items()]
    cols += [dict_value(F.col("_rdr"), k, cast).alias(c) for k, c in schemas.RDR_KEYS.items()]
    return parsed.select(*df.columns, *cols)


def dictionary_keys(df: DataFrame, column: str) -> list[str]:
    """All keys that the dictionary texts of a column hold in any row, sorted.

    Tasks reduce their rows to distinct keys, so the driver receives only those.
    """
    keys = df.select(F.explode(F.map_keys(parse_dict(column))).alias("key")).distinct()
    return sorted(row.key for row in keys.collect())


def expand_dictionary(df: DataFrame, column: str, keys: list[str] | None = None) -> DataFrame:
    """Add one text column per key of a dictionary column, named ``<column>_<key>``.

    Without ``keys`` these are the keys found anywhere in the column.  Absent
    keys and malformed texts give null.  Names that differ only by case, or that
    the table has already, get a number.
    """
    keys = dictionary_keys(df, column) if keys is None else keys
    taken, names = {name.lower() for name in df.columns}, []
    for key in keys:
        name, number = f"{column}_{key}", 2
        while name.lower() in taken:
            name, number = f"{column}_{key}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    values = F.when(F.col(column).isNotNull(), parse_dict(column))
    return (df.withColumn("_values", values)
            .select(*(F.col(f"`{name}`") for name in df.columns),
                    *(F.try_element_at("_values", F.lit(key)).alias(name) for key, name in zip(keys, names))))


def attach_rider_id(results: DataFrame, riders: DataFrame,
                    name_col: str = "rider") -> DataFrame:
    """Left join results to rider keys on exact name; unmatched rows keep a null id.

    ``riders`` needs ``fullname`` and ``rider_id``.  A null name matches nothing.
    """
    keys = riders.select(F.col("fullname").alias("_name"), "rider_id")
    return results.join(keys, results[name_col] == keys["_name"], "left").drop("_name")


def rows_per_bucket(results: DataFrame, riders: DataFrame, bucket: Column, name_col: str = "rider") -> DataFrame:
    """How many rows :func:`attach_rider_id` gives per bucket (``_bucket, _n``), without that join.

    Every result row counts once, and once more for each further rider of its
    name.  Only names that riders share are looked up; they are broadcast if
    there are no more than ``SHARED_NAMES``.
    """
    rows = results.select(bucket.alias("_bucket"), F.col(name_col).alias("_name"))
    shared = (riders.where("fullname is not null").groupBy(F.col("fullname").alias("_name"))
              .agg((F.count(F.lit(1)) - 1).alias("_n")).where("_n > 0"))
    few = shared.limit(SHARED_NAMES + 1).count() <= SHARED_NAMES
    further = rows.join(F.broadcast(shared) if few else shared, "_name").select("_bucket", "_n")
    return (rows.select("_bucket", F.lit(1).cast("long").alias("_n")).union(further)
            .groupBy("_bucket").agg(F.sum("_n").alias("_n")))


def enrich_results(results: DataFrame, riders_expanded: DataFrame,
                   rider_cols: list[str], name_col: str = "rider") -> DataFrame:
    """Inner join results to rider attributes on exact name.

    ``rider_cols`` are taken from the rider side; callers rename clashing
    columns first so that, for example, race standing ``gc`` and rider
    speciality ``pps_gc`` stay apart.
    """
    side = riders_expanded.select(F.col("fullname").alias("_name"), *rider_cols)
    return results.join(side, results[name_col] == side["_name"], "inner").drop("_name")
