"""Profiling operators: shape, numeric statistics, distinct and top values,
missingness, histograms and kernel density curves.

Wide statistics are computed in one aggregate (one output row, partial
aggregation on every map task).  Text statistics share one unpivoted
(column, value, n) count: distinct counts and top values both read it, so
the raw rows are scanned and shuffled once for both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton.operators.quantiles import binned_stats, exact_quantiles, moments

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TEXT_TYPES = (T.StringType, T.TimestampType, T.TimestampNTZType)


def q(name: str) -> Column:
    """Column reference that tolerates any characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, TEXT_TYPES)]


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Value as text; timestamps in ISO 8601 (fraction only when non-zero)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))
    return c.cast("string")


def column_list(df: DataFrame, names: list[str]) -> DataFrame:
    """A small table of (column, position) for the given names."""
    spark = df.sparkSession
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)],
                                 "column string, position int")


def table_shape(df: DataFrame) -> DataFrame:
    """(column, position, type, n_rows, n_cols): one row per column, one row count."""
    meta = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("type"))
                     for i, f in enumerate(df.schema.fields)])
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return n.select(F.explode(meta).alias("m"), "n_rows").select(
        "m.column", "m.position", "m.type", "n_rows", F.lit(len(df.columns)).alias("n_cols"))


def unpivot_values(df: DataFrame, cols: list[str], cast: str = "double",
                   name: str = "column", value: str = "value") -> DataFrame:
    """Long form (column, value) of ``cols`` with nulls removed."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    parts = F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"),
                 (as_text(q(c), types[c]) if cast == "string" else q(c).cast(cast)).alias("v"))
        for c in cols]))
    return (df.select(parts.alias("_kv"))
              .select(F.col("_kv.c").alias(name), F.col("_kv.v").alias(value))
              .where(F.col(value).isNotNull()))


def numeric_bins(df: DataFrame) -> DataFrame | None:
    """The stored bins from which :func:`describe_numeric` takes its statistics; None without number columns."""
    cols = numeric_columns(df)
    return binned_stats(unpivot_values(df, cols), ["column"], "value") if cols else None


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True,
                     accuracy: int = 10000, bins: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    The exact path scans the data twice: one aggregate per (column, value
    bin) gives the moments and the rank index, and a second pass reads only
    the bins holding the quartiles.  ``bins`` spares the first scan.
    ``exact=False`` uses a quantile sketch (rank error at most n/accuracy) in a
    single aggregate.
    """
    cols = cols if cols is not None else numeric_columns(df)
    schema = ("column string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    order = column_list(df, cols)
    values = unpivot_values(df, cols)
    if exact:
        bins = bins if bins is not None else binned_stats(values, ["column"], "value")
        stats = moments(bins, ["column"])
        quart = exact_quantiles(values, ["column"], "value", [0.25, 0.5, 0.75], bins=bins).select(
            "column", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
        joined = stats.join(quart, "column")
    else:
        x = F.when(~F.isnan("value"), F.col("value"))
        joined = values.groupBy("column").agg(
            F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.max(x).alias("max"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_p")).select(
            "column", "n", "mean", "std", "min", "max", F.col("_p")[0].alias("p25"),
            F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p75"))
    return (order.join(joined, "column", "left").orderBy("position")
                 .select("column", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
                         "mean", "std", "min", "p25", "p50", "p75", "max"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, n): rows per distinct non-null value of each column, as text.

    String columns are unpivoted and counted together.  Other columns (for
    example timestamps) are counted on their typed value first and only
    their distinct values are turned into text.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    strings = [c for c in cols if isinstance(types[c], T.StringType)]
    others = [c for c in cols if c not in strings]
    parts = []
    if strings:
        parts.append(unpivot_values(df, strings, cast="string").groupBy("column", "value").agg(
            F.count(F.lit(1)).alias("n")))
    for c in others:
        parts.append(df.where(q(c).isNotNull()).groupBy(q(c).alias("_x")).agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit(c).alias("column"), as_text(F.col("_x"), types[c]).alias("value"), "n"))
    if not parts:
        return df.sparkSession.createDataFrame([], "column string, value string, n bigint")
    return reduce(DataFrame.unionByName, parts)


def distinct_counts(df: DataFrame, cols: list[str] | None = None,
                    counts: DataFrame | None = None) -> DataFrame:
    """(column, n_distinct): exact distinct non-null values; 0 for an all-null column.

    Built from the shared value count without a join, so the count's
    exchange is reused by the top-values branch of a profile.
    """
    cols = cols if cols is not None else string_columns(df)
    counts = counts if counts is not None else value_counts(df, cols)
    zeros = df.sparkSession.createDataFrame([(c, 0) for c in cols], "column string, n long")
    per = counts.groupBy("column").agg(F.count_if(F.col("n") > 0).alias("n")).unionByName(zeros)
    position = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    return (per.groupBy("column").agg(F.sum("n").alias("n_distinct"))
               .orderBy(position)
               .select("column", F.col("n_distinct").cast("bigint").alias("n_distinct")))


def approx_distinct_counts(df: DataFrame, cols: list[str] | None = None,
                           rsd: float = 0.01) -> DataFrame:
    """(column, n_distinct) estimated with HyperLogLog++ (relative std. error ``rsd``).

    Values are unpivoted so each column keeps one sketch per group; partial
    sketches merge across tasks, so memory stays fixed whatever the size.
    """
    cols = cols if cols is not None else string_columns(df)
    per = unpivot_values(df, cols, cast="string").groupBy("column").agg(
        F.approx_count_distinct("value", rsd).alias("n_distinct"))
    return (column_list(df, cols).join(per, "column", "left").orderBy("position")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")))


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """(column, rank, value, n): the k most frequent values per column.

    Ties break by value ascending in binary (code point) order.  The
    filtered ``row_number`` is planned as a window group limit, which keeps
    only k rows per column on each task before the exchange.
    """
    w = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("column", F.col("rank").cast("int"), "value", F.col("n").cast("bigint")))


def missing_summary(df: DataFrame) -> DataFrame:
    """(column, pct_missing) for columns with gaps, most missing first.

    Null and floating NaN count as missing; placeholder text does not.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        miss = q(c).isNull()
        if isinstance(types[c], (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(q(c))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    wide = df.agg(*aggs)
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("m")) for i, c in enumerate(df.columns)
    ])).alias("s")).select(
        F.col("s.column").alias("column"),
        (F.lit(100.0) * F.col("s.m") / F.col("_rows")).alias("pct_missing"))
    return long.where(F.col("pct_missing") > 0).orderBy(F.desc("pct_missing"), "column")


def head_rows(df: DataFrame, order_by: list[str | Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in the given order (planned as a distributed take-ordered)."""
    return df.orderBy(*order_by).limit(n)


# ---------------------------------------------------------------- distributions

def _value_stats(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.stddev_samp("value").alias("sd"))


def histogram(long_df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Equal-width bins per variable over min..max, last bin closed, empty bins kept.

    ``long_df`` is (variable, value).  A constant variable is widened by 0.5
    each way.  Only the per-variable bounds (one row each) are joined back.
    """
    spark = long_df.sparkSession
    vals = long_df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    nb = spark.createDataFrame(list(bins.items()), "variable string, bins int")
    stats = _value_stats(vals).join(nb, "variable").select(
        "variable", "bins",
        F.when(F.col("hi") > F.col("lo"), F.col("lo")).otherwise(F.col("lo") - 0.5).alias("lo"),
        F.when(F.col("hi") > F.col("lo"), F.col("hi")).otherwise(F.col("hi") + 0.5).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.col("bins")
    counted = (vals.join(F.broadcast(stats), "variable")  # one row per variable
               .withColumn("bin", F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1,
                                          F.col("bins")).cast("int"))
               .groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = stats.select("variable", "lo", "hi", "bins",
                        F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.col("bins")
    return (grid.join(counted, ["variable", "bin"], "left")
                .select("variable", "bin",
                        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
                        F.when(F.col("bin") == F.col("bins"), F.col("hi"))
                         .otherwise(F.col("lo") + F.col("bin") * w).alias("bin_hi"),
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


# Bandwidths beyond which a normal kernel is left out: exp(-9 ** 2 / 2) is below 3e-18.
KERNEL_REACH = 9.0


def density_curve(long_df: DataFrame, bins: dict[str, int], grid: int = 200) -> DataFrame:
    """Gaussian kernel density on ``grid`` points per variable, Scott-style bandwidth.

    h = s * n^(-1/5) with s the sample deviation; ``scaled`` multiplies the
    density by n and the histogram bin width.  Values are first collapsed
    to (value, count); each distinct value then adds to the grid points within
    ``KERNEL_REACH`` bandwidths, beyond which it would change no density by
    1e-17 of its peak.  Variables with n < 2 or s = 0 give no rows.
    """
    spark = long_df.sparkSession
    vals = long_df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    nb = spark.createDataFrame(list(bins.items()), "variable string, bins int")
    stats = (_value_stats(vals).join(nb, "variable")
             .where((F.col("n") >= 2) & (F.col("sd") > 0))
             .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("bins")))
    distinct = vals.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    last = grid - 1

    def place(value: Column) -> Column:
        """Where a value lies on the grid, from 0 to ``last``."""
        steps = (value - F.col("lo")) * last / (F.col("hi") - F.col("lo"))
        return F.greatest(F.lit(0.0), F.least(F.lit(float(last)), steps))

    reach = F.lit(KERNEL_REACH) * F.col("h")
    near = F.sequence(F.floor(place(F.col("value") - reach)).cast("int"),
                      F.ceil(place(F.col("value") + reach)).cast("int"))
    x = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / F.lit(last)
    kernel = F.col("c") * F.exp(-0.5 * F.pow((x - F.col("value")) / F.col("h"), 2))
    contrib = (distinct.join(F.broadcast(stats), "variable").withColumn("i", F.explode(near))
               .select("variable", "i", kernel.alias("k")))
    empty = stats.select("variable", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"), F.lit(0.0).alias("k"))
    summed = (contrib.union(empty).groupBy("variable", "i").agg(F.sum("k").alias("k"))
              .join(F.broadcast(stats), "variable").withColumn("x", x))
    norm = 1.0 / (2.0 * 3.141592653589793) ** 0.5
    dens = F.col("k") * F.lit(norm) / (F.col("n") * F.col("h"))
    return summed.select("variable", F.col("i").cast("int"), "x", dens.alias("density"),
                         (dens * F.col("n") * F.col("w")).alias("scaled"))


def iqr_fences(long_df: DataFrame) -> DataFrame:
    """Quartile fences and outlier counts per variable of a (variable, value) table."""
    vals = long_df.where(F.col("value").isNotNull() & ~F.isnan("value"))
    qs = exact_quantiles(vals, ["variable"], "value", [0.25, 0.75]).select(
        "variable", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    fences = qs.select("variable", "q1", "q3",
                       (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                       (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    counts = vals.join(F.broadcast(fences.select("variable", "lo", "hi")), "variable").groupBy(
        "variable").agg(F.count(F.lit(1)).alias("n_values"),
                        F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
                        .alias("n_outliers"))
    return fences.join(counts, "variable").select(
        "variable", "q1", "q3", "lo", "hi", F.col("n_values").cast("bigint"),
        F.col("n_outliers").cast("bigint"))


# ---------------------------------------------------------------- full profile

PROFILE_SCHEMA = "section string, column string, metric string, value double, text string"


def profile_table(df: DataFrame, sample_order: list[str | Column], k: int = 5,
                  bins: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Long-form profile: shape, type, numeric, distinct, top and sample sections.

    Distinct counts and top values come from one shared value count.  ``bins``
    and ``counts`` may pass in :func:`numeric_bins` and :func:`value_counts` of ``df``.
    An empty table yields only its shape and type rows.
    """
    spark = df.sparkSession
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    n = df.agg(F.count(F.lit(1)).alias("n"))
    shape = n.select(F.lit("shape").alias("section"), null_s.alias("column"),
                     F.explode(F.array(
                         F.struct(F.lit("n_rows").alias("metric"), F.col("n").cast("double").alias("value")),
                         F.struct(F.lit("n_cols").alias("metric"), F.lit(float(len(df.columns))).alias("value")),
                     )).alias("s")).select("section", "column", "s.metric", "s.value", null_s.alias("text"))
    type_rows = spark.createDataFrame(
        [("type", c, "type", None, types[c].simpleString()) for c in df.columns], PROFILE_SCHEMA)
    parts = [shape, type_rows]

    num_cols = numeric_columns(df)
    if num_cols:
        stats = describe_numeric(df, num_cols, bins=bins)
        metrics = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
        parts.append(stats.select(
            F.lit("numeric").alias("section"), "column",
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("s"))
            .select("section", "column", "s.metric", "s.value", null_s.alias("text")))

    txt_cols = text_columns(df)
    if txt_cols:
        counts = counts if counts is not None else value_counts(df, txt_cols)
        parts.append(distinct_counts(df, txt_cols, counts).select(
            F.lit("distinct").alias("section"), "column", F.lit("n_distinct").alias("metric"),
            F.col("n_distinct").cast("double").alias("value"), null_s.alias("text")))
        parts.append(top_values(counts, k).select(
            F.lit("top").alias("section"), "column",
            F.concat(F.lit("top"), F.col("rank").cast("string")).alias("metric"),
            F.col("n").cast("double").alias("value"), F.col("value").alias("text")))

    sample = head_rows(df, sample_order, k).withColumn(
        "_row", F.row_number().over(Window.orderBy(*sample_order)))
    parts.append(sample.select(
        F.lit("sample").alias("section"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), as_text(q(c), types[c]).alias("text"))
                            for c in df.columns])).alias("s"),
        F.concat(F.lit("row"), F.col("_row").cast("string")).alias("metric"))
        .select("section", "s.column", "metric", null_d.alias("value"), "s.text"))
    return reduce(DataFrame.unionByName, parts)
