"""Links result rows to riders by normalised name, telling namesakes apart by age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peloton.functions import rider_key
from peloton.operators.cleaning import normalise_name


def resolve_riders(results: DataFrame, rider_infos: DataFrame) -> DataFrame:
    """Every result row once, with ``n_candidates`` and the one ``rider_id`` that fits, or null.

    Riders fit by name when the names are equal after normalising.  Of several,
    the one fits whose birth year gives the age on the sheet, before or after
    the birthday.  Namesakes are counted by birth year, so a name's entry stays
    small however many riders bear it.
    """
    year = F.substring("birthdate", 1, 4)
    people = (rider_infos.select("fullname", "birthdate", rider_key().alias("id")).where("id IS NOT NULL")
              .dropDuplicates(["id"])
              .select("id", normalise_name("fullname").alias("_norm"),
                      F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")).alias("year")))
    by_year = people.groupBy("_norm", "year").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
    by_name = by_year.groupBy("_norm").agg(
        F.sum("n").cast("int").alias("n_candidates"), F.min("id").alias("_only"),
        F.collect_list(F.struct("year", "n", "id")).alias("_years"))
    names = (results.where("rider IS NOT NULL").select("rider").distinct()
             .withColumn("_norm", normalise_name("rider")).join(by_name, "_norm").drop("_norm"))
    born = F.col("season") - F.col("age")
    fitting = F.filter("_years", lambda y: y["year"].isin(born, born - 1))
    chosen = F.when(F.col("n_candidates") == 1, F.col("_only")).when(
        (F.size(fitting) == 1) & (F.get(fitting, F.lit(0))["n"] == 1), F.get(fitting, F.lit(0))["id"])
    return results.join(names, "rider", "left").select(
        "season", "source_row", "rider", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        chosen.alias("rider_id"))


def link_report(linked: DataFrame) -> DataFrame:
    """Rows linked to a rider, ambiguous ones and those without a candidate."""
    return linked.agg(F.count("rider_id").alias("linked"),
                      F.count_if(F.col("rider_id").isNull() & (F.col("n_candidates") > 0)).alias("ambiguous"),
                      F.count_if(F.col("n_candidates") == 0).alias("without_candidate"))
