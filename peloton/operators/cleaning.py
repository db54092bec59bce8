"""Row-level cleaning, normalisation and encoding of result tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton import schemas
from peloton.functions import is_plain_number, length_km, race_date, time_seconds
from peloton.operators.copies import distinct_rows
from peloton.operators.quantiles import exact_quantiles


def filter_finishers(df: DataFrame, rank_col: str = "rank_raw") -> DataFrame:
    """Keep rows whose rank text is only ASCII digits (classified finishers)."""
    return df.where(is_plain_number(rank_col))


def one_hot(df: DataFrame, col: str, levels: list[str], drop_first: bool = True,
            prefix: str | None = None) -> DataFrame:
    """Indicator column per level (sorted by code point), first level dropped.

    ``levels`` is the bounded list of distinct values, collected by the
    caller.  A null value gives 0 in every indicator.
    """
    levels = sorted(levels)
    keep = levels[1:] if drop_first else levels
    prefix = prefix or col
    return df.select("*", *[F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0))
                            .alias(f"{prefix}_{v}") for v in keep])


def distinct_levels(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a low-cardinality column (bounded metadata)."""
    return sorted(r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect())


def validation_rules(df: DataFrame) -> dict[str, Column]:
    """Named failure conditions of a result row (True = the row fails the rule)."""
    rank = F.col("rank_raw")
    time = F.col("time_raw")
    return {
        "rank_invalid": rank.isNull() | ~(is_plain_number(rank) | rank.isin(*schemas.RANK_STATUS_CODES)),
        "date_invalid": race_date("date_raw").isNull(),
        "length_invalid": length_km("length_raw").isNull(),
        "time_invalid": time.isNull() | ((time != "-") & time_seconds(time).isNull()),
        "rider_missing": F.col("rider").isNull(),
    }


REPEAT_RULE = "repeated_row"


def flag_failures(df: DataFrame) -> DataFrame:
    """One row per distinct result row and failure pattern, with ``failed_rules`` and ``copies``.

    Identical rows are counted first (:func:`peloton.operators.copies.distinct_rows`).
    Each distinct row yields its first copy (with its format failures, or
    none) and, when repeated, one entry for its later copies, which also
    fail ``repeated_row``; ``copies`` says how many rows an entry stands for.
    """
    counted = distinct_rows(df, "_n")
    rules = validation_rules(df)
    names = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]),
                     lambda x: x.isNotNull())
    first = F.struct(names.alias("failed_rules"), F.lit(1).cast("long").alias("copies"))
    later = F.struct(F.concat(names, F.array(F.lit(REPEAT_RULE))).alias("failed_rules"),
                     (F.col("_n") - 1).alias("copies"))
    entries = F.filter(F.array(first, later), lambda e: e["copies"] > 0)
    return (counted.select(*df.columns, F.explode(entries).alias("_e"))
                   .select(*df.columns, "_e.failed_rules", "_e.copies"))


def rule_counts(flagged: DataFrame) -> DataFrame:
    """(rule, n_rows) for every rule, 0 when no row fails it."""
    spark = flagged.sparkSession
    all_rules = spark.createDataFrame([(r, i) for i, r in enumerate(
        list(validation_rules(flagged).keys()) + [REPEAT_RULE])], "rule string, _o int")
    counts = flagged.select(F.explode("failed_rules").alias("rule"), "copies").groupBy("rule").agg(
        F.sum("copies").alias("n_rows"))
    return (all_rules.join(counts, "rule", "left").orderBy("_o")
            .select("rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


def impute_median(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Replace null or non-positive values by the median of the positive ones.

    Adds ``<col>_imputed`` flags.  A column with no known value is unchanged.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in cols]))
        .alias("kv")).select("kv.*").where(F.col("value") > 0)
    med = exact_quantiles(long, ["variable"], "value", [0.5])
    # One median per column: bounded metadata, attached as literals.
    medians = {r["variable"]: r["q0"] for r in med.collect()}
    sel, flags = [key], []
    for c in cols:
        m = medians.get(c)
        unknown = F.col(c).isNull() | (F.col(c) <= 0)
        if m is None:
            sel.append(F.col(c))
            flags.append(F.lit(False).alias(f"{c}_imputed"))
        else:
            sel.append(F.when(unknown, F.lit(float(m))).otherwise(F.col(c)).alias(c))
            flags.append(unknown.alias(f"{c}_imputed"))
    return df.select(*sel, *flags)


def _normalise_names(s: pd.Series) -> pd.Series:
    def norm(x):
        if x is None:
            return None
        x = unicodedata.normalize("NFC", x)
        return " ".join(x.split()).casefold()
    return s.map(norm)


normalise_name = F.pandas_udf(_normalise_names, T.StringType())
normalise_name.__doc__ = """Unicode NFC, trimmed, inner white space collapsed, case-folded (Arrow-batched)."""


def unmatched_names(results: DataFrame, riders: DataFrame) -> DataFrame:
    """Result names with no exact rider match, and the rider they match after normalising.

    Only distinct names pass through the normalising function.
    """
    names = (results.where(F.col("rider").isNotNull()).groupBy("rider")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    full = riders.select(F.col("fullname")).where(F.col("fullname").isNotNull()).distinct()
    unmatched = names.join(full, names["rider"] == full["fullname"], "left_anti")
    cands = (full.withColumn("_norm", normalise_name("fullname"))
             .groupBy("_norm").agg(F.count(F.lit(1)).alias("n_candidates"),
                                   F.min("fullname").alias("_one")))
    un = unmatched.withColumn("_norm", normalise_name("rider"))
    return (un.join(cands, "_norm", "left")
              .select("rider", F.col("n_rows").cast("bigint"),
                      F.coalesce("n_candidates", F.lit(0)).cast("int").alias("n_candidates"),
                      F.when(F.col("n_candidates") == 1, F.col("_one")).alias("candidate")))
