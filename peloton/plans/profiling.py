"""Exploration jobs: shapes, statistics, distributions and leaderboards."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton import schemas
from peloton.functions import race_date
from peloton.operators import profile as P
from peloton.operators import reconcile as R
from peloton.plans.inputs import rider_infos
from peloton.session import cut_lineage
from peloton.sources.csv_files import load_csv_folder
from peloton.sources.tables import header_of, read_source, read_stored, table_names, union_by_name

RESULT_NUMERIC = ["source_row", "gc", "age", "uci_points", "points", "circuit", "race_id", "stage_number"]
HIST_BINS_RESULTS = {"age": 20, "uci_points": 30, "gc": 50}
HIST_BINS_RIDERS = {"height": 20, "weight": 20}


def _stage_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "stage_results")


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of stage_results with position, type and the table's shape."""
    return P.table_shape(read_stored(spark, source_dir, "stage_results"))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max per numeric column."""
    return P.describe_numeric(_stage_results(spark, source_dir))


def approx_describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """As describe_numeric, with quartiles from a quantile sketch (one pass)."""
    return P.describe_numeric(_stage_results(spark, source_dir), exact=False)


def _describe_sql() -> str:
    parts = []
    for c in RESULT_NUMERIC:
        parts.append(f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
  stddev_samp({c}) AS std, min({c})::DOUBLE AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
  quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM stage_results""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct non-null values per text column of stage_results."""
    return P.distinct_counts(_stage_results(spark, source_dir))


def _string_columns_sql(template: str, joiner: str = "\nUNION ALL\n") -> str:
    from peloton import schemas
    from pyspark.sql import types as T
    cols = [f.name for f in schemas.STAGE_RESULTS.fields if isinstance(f.dataType, T.StringType)]
    return joiner.join(template.format(c=c) for c in cols)


DISTINCT_COUNTS_SQL = _string_columns_sql(
    """SELECT '{c}' AS "column", count(DISTINCT {c}) AS n_distinct FROM stage_results""")


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per text column (one aggregate)."""
    return P.approx_distinct_counts(_stage_results(spark, source_dir))


def missing_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent missing per column, only columns with gaps, most missing first."""
    return P.missing_summary(_stage_results(spark, source_dir))


def _missing_sql() -> str:
    from peloton import schemas
    parts = [f"""SELECT '{f.name}' AS "column", 100.0 * count_if({f.name} IS NULL) / count(*) AS pct_missing
  FROM stage_results""" for f in schemas.STAGE_RESULTS.fields]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE pct_missing > 0"


MISSING_SUMMARY_SQL = _missing_sql()


def _measures(spark: SparkSession, source_dir: str, result_vars, rider_vars) -> DataFrame:
    res = _stage_results(spark, source_dir)
    rid = rider_infos(spark, source_dir)
    long_res = P.unpivot_values(res, result_vars, name="variable")
    long_rid = P.unpivot_values(rid, rider_vars, name="variable")
    return long_res.unionByName(long_rid)


def histogram_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width histograms: age, uci_points, gc (results); height, weight (riders)."""
    bins = {**HIST_BINS_RESULTS, **HIST_BINS_RIDERS}
    return P.histogram(_measures(spark, source_dir, list(HIST_BINS_RESULTS), list(HIST_BINS_RIDERS)), bins)


def _hist_sql() -> str:
    parts = []
    for table, bins in (("stage_results", HIST_BINS_RESULTS), ("rider_infos", HIST_BINS_RIDERS)):
        for v, b in bins.items():
            parts.append(f"""SELECT '{v}' AS variable, {b} AS bins, {v}::DOUBLE AS value FROM {table} WHERE {v} IS NOT NULL""")
    vals = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({vals}),
st AS (SELECT variable, any_value(bins) AS bins,
         CASE WHEN max(value) > min(value) THEN min(value) ELSE min(value) - 0.5 END AS lo,
         CASE WHEN max(value) > min(value) THEN max(value) ELSE max(value) + 0.5 END AS hi
       FROM v GROUP BY variable),
g AS (SELECT variable, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM st),
c AS (SELECT v.variable, least(floor((value - lo) / ((hi - lo) / st.bins)) + 1, st.bins)::INTEGER AS bin,
         count(*) AS n FROM v JOIN st USING (variable) GROUP BY ALL)
SELECT g.variable, g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / bins AS bin_lo,
       CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * (hi - lo) / bins END AS bin_hi,
       coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (variable, bin)
"""


HISTOGRAM_BINS_SQL = _hist_sql()


def density_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density over the five histogram variables, 200 points each."""
    bins = {**HIST_BINS_RESULTS, **HIST_BINS_RIDERS}
    return P.density_curve(_measures(spark, source_dir, list(HIST_BINS_RESULTS), list(HIST_BINS_RIDERS)), bins)


def _density_sql() -> str:
    parts = []
    for table, bins in (("stage_results", HIST_BINS_RESULTS), ("rider_infos", HIST_BINS_RIDERS)):
        for v, b in bins.items():
            parts.append(f"SELECT '{v}' AS variable, {b} AS bins, {v}::DOUBLE AS value FROM {table} WHERE {v} IS NOT NULL")
    vals = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({vals}),
st AS (SELECT variable, count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd,
         any_value(bins) AS bins FROM v GROUP BY variable HAVING count(*) >= 2 AND stddev_samp(value) > 0),
d AS (SELECT variable, value, count(*) AS c FROM v GROUP BY variable, value),
g AS (SELECT variable, lo, hi, n, sd * pow(n, -0.2) AS h, (hi - lo) / bins AS w,
         unnest(range(0, 200)) AS i FROM st),
k AS (SELECT g.variable, g.i, g.lo + g.i * (g.hi - g.lo) / 199 AS x, g.n, g.h, g.w,
         sum(d.c * exp(-0.5 * pow((g.lo + g.i * (g.hi - g.lo) / 199 - d.value) / g.h, 2))) AS s
       FROM g JOIN d USING (variable) GROUP BY g.variable, g.i, g.lo, g.hi, g.n, g.h, g.w)
SELECT variable, i::INTEGER AS i, x, s / (sqrt(2 * pi()) * n * h) AS density,
       s / (sqrt(2 * pi()) * n * h) * n * w AS scaled
FROM k
"""


DENSITY_CURVE_SQL = _density_sql()


def measure_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts for gc, age, points, uci_points, height, weight."""
    return P.iqr_fences(_measures(spark, source_dir, ["gc", "age", "points", "uci_points"],
                                  ["height", "weight"]))


def _outliers_sql() -> str:
    parts = []
    for table, cols in (("stage_results", ["gc", "age", "points", "uci_points"]),
                        ("rider_infos", ["height", "weight"])):
        for v in cols:
            parts.append(f"SELECT '{v}' AS variable, {v}::DOUBLE AS value FROM {table} WHERE {v} IS NOT NULL")
    vals = "\nUNION ALL\n".join(parts)
    return f"""
WITH v AS ({vals}),
f AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY variable)
SELECT variable, q1, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi, count(*) AS n_values,
       count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN f USING (variable) GROUP BY variable, q1, q3
"""


MEASURE_OUTLIERS_SQL = _outliers_sql()


def head_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five result rows in (source_file, source_row) order."""
    return P.head_rows(_stage_results(spark, source_dir), ["source_file", "source_row"], 5)


HEAD_ROWS_SQL = "SELECT * FROM stage_results ORDER BY source_file, source_row LIMIT 5"


def top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most frequent teams and races (results) and countries (riders)."""
    res = _stage_results(spark, source_dir)
    counts = P.value_counts(res, ["team", "race_name"]).unionByName(
        P.value_counts(rider_infos(spark, source_dir), ["country"]))
    return P.top_values(counts, 10)


TOP_VALUES_SQL = """
WITH c AS (
  SELECT 'team' AS "column", team AS value, count(*) AS n FROM stage_results WHERE team IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'race_name', race_name, count(*) FROM stage_results WHERE race_name IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'country', country, count(*) FROM rider_infos WHERE country IS NOT NULL GROUP BY 2)
SELECT "column", rank::INTEGER AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "binary" ASC) AS rank FROM c)
WHERE rank <= 10
"""


def top_values_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five most frequent values of every text column of stage_results."""
    res = _stage_results(spark, source_dir)
    return P.top_values(P.value_counts(res, P.string_columns(res)), 5)


TOP_VALUES_PER_COLUMN_SQL = """
WITH c AS (""" + _string_columns_sql(
    """SELECT '{c}' AS "column", {c} AS value, count(*) AS n FROM stage_results WHERE {c} IS NOT NULL GROUP BY 2""") + """)
SELECT "column", rank::INTEGER AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS rank FROM c)
WHERE rank <= 5
"""


def mean_gc_by_rider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of non-null standings per rider name, with the number averaged."""
    return (_stage_results(spark, source_dir).where(F.col("rider").isNotNull())
            .groupBy("rider").agg(F.avg("gc").alias("mean_gc"), F.count("gc").alias("n_gc")))


MEAN_GC_BY_RIDER_SQL = """
SELECT rider, avg(gc) AS mean_gc, count(gc) AS n_gc FROM stage_results WHERE rider IS NOT NULL GROUP BY rider
"""


def best_average_gc(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k riders with the lowest mean standing; riders without a standing sort last."""
    means = mean_gc_by_rider(spark, source_dir)
    w = Window.orderBy(F.asc_nulls_last("mean_gc"), F.asc("rider"))
    top = means.orderBy(F.asc_nulls_last("mean_gc"), F.asc("rider")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "rider", "mean_gc")


BEST_AVERAGE_GC_SQL = """
SELECT row_number() OVER (ORDER BY mean_gc ASC NULLS LAST, rider)::INTEGER AS rank, rider, mean_gc
FROM (SELECT rider, avg(gc) AS mean_gc FROM stage_results WHERE rider IS NOT NULL GROUP BY rider)
ORDER BY mean_gc ASC NULLS LAST, rider LIMIT 10
"""


def stage_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per non-null stage type."""
    return (_stage_results(spark, source_dir).where(F.col("stage_type").isNotNull())
            .groupBy("stage_type").agg(F.count(F.lit(1)).alias("n")))


STAGE_TYPE_COUNTS_SQL = """
SELECT stage_type, count(*) AS n FROM stage_results WHERE stage_type IS NOT NULL GROUP BY stage_type
"""


def results_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result rows per calendar year of the parsed race date; unparsable dates drop out."""
    d = race_date("date_raw")
    return (_stage_results(spark, source_dir).select(F.year(d).alias("year"))
            .where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n")))


RESULTS_PER_YEAR_SQL = """
SELECT year(d)::INTEGER AS year, count(*) AS n FROM (
  SELECT try_strptime(date_raw, '%d %B %Y')::DATE AS d FROM stage_results
  WHERE regexp_full_match(date_raw, '[0-9]{1,2} [A-Za-z]+ [0-9]{4}'))
WHERE d IS NOT NULL GROUP BY 1
"""


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-form profile of stage_results: shape, types, statistics, distinct, top, sample."""
    return P.profile_table(read_stored(spark, source_dir, "stage_results"), ["source_file", "source_row"])


def summarize_csv_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Stack all CSV files below ``folder``, their layouts unknown, and describe the columns.

    The stacked table goes to ``out``/rows with every value kept and the report
    on each file to ``out``/report.  One row per header: ``column, type, n_files,
    n_values, n_distinct``.  ``type`` is the narrowest that holds all values;
    only text columns have a number of distinct values.
    """
    rows, _ = load_csv_folder(spark, folder, out, unnamed="Unnamed: 0", find_types=True)
    fields = [f for f in rows.schema.fields if f.name != "source_file"]
    headers = {f.name: header_of(f) for f in fields}
    if not fields:
        return spark.createDataFrame([], "column string, type string, n_files bigint, n_values bigint, n_distinct bigint")
    counted = rows.agg(*(F.count(P.q(f.name)).alias(f"n_{i}") for i, f in enumerate(fields)))
    texts = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    distinct = P.distinct_counts(rows, texts).select(F.col("column").alias("name"), "n_distinct")
    files = spark.read.parquet(f"{out}/report").where("status = 'read'").select(F.explode("headers").alias("column"))
    columns = counted.select(F.inline(F.array(*(F.struct(
        F.lit(f.name).alias("name"), F.lit(headers[f.name]).alias("column"),
        F.lit(f.dataType.simpleString()).alias("type"), F.col(f"n_{i}").alias("n_values"))
        for i, f in enumerate(fields)))))
    return (columns.join(files.groupBy("column").agg(F.count(F.lit(1)).alias("n_files")), "column", "left")
            .join(distinct, "name", "left")
            .select("column", "type", F.coalesce("n_files", F.lit(0)).alias("n_files"), "n_values", "n_distinct"))


PROFILE_SOURCES = ["stage_results", "rider_infos", "rider_urls", "team_urls", "results_export"]
SHEETS = ["rider_infos", "rider_urls", "team_urls", "stage_results"]


def _attempt(build: Callable[[], DataFrame]) -> tuple[DataFrame | None, str | None]:
    """The stored result of a job and None, or None and the whole error, such as that of a damaged data page."""
    try:
        return cut_lineage(build()), None
    except Exception as exc:  # a failing source is reported, not fatal
        return None, f"{type(exc).__name__}: {exc}"


def _open(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table with its declared types, or any other table with its stored ones."""
    known = name in schemas.SOURCES
    return read_source(spark, source_dir, name) if known else read_stored(spark, source_dir, name)


def _added_up(stacked: DataFrame, tables: list[tuple[DataFrame, DataFrame | None, DataFrame]]) -> tuple[
        DataFrame | None, DataFrame]:
    """Bins and value counts of stacked tables, from those of each table, so that no row is counted twice.

    Only columns whose types clash are counted again, as their values become text.
    """
    kinds = {header_of(f): f for f in stacked.schema.fields}
    clash = {kinds[header_of(f)].name for df, *_ in tables for f in df.schema.fields
             if isinstance(kinds[header_of(f)].dataType, P.TEXT_TYPES) and f.dataType != kinds[header_of(f)].dataType}

    def renamed(df: DataFrame, counted: DataFrame) -> DataFrame:
        names = F.create_map(*(F.lit(name) for f in df.schema.fields for name in (f.name, kinds[header_of(f)].name)))
        return counted.withColumn("column", names[F.col("column")]).where(~F.col("column").isin(*clash))

    bins = [renamed(df, own) for df, own, _ in tables if own is not None]
    counts = reduce(DataFrame.unionByName, [renamed(df, own) for df, _, own in tables])
    counts = counts.groupBy("column", "value").agg(F.sum("n").alias("n"))
    if clash:
        counts = counts.unionByName(P.value_counts(stacked, sorted(clash)))
    return reduce(DataFrame.unionByName, bins) if bins else None, counts


def profile_sources(spark: SparkSession, source_dir: str, names: list[str] | None = PROFILE_SOURCES) -> DataFrame:
    """Profile every source alone and all sheets stacked by column name.

    ``names`` None takes all tables that the folder holds.  A source that can't
    be read to its end yields one 'failed' status row with the whole error, and
    the others are still profiled.
    """
    def profile(name: str, df: DataFrame, bins: DataFrame | None, counts: DataFrame) -> DataFrame:
        order = [P.q(c).asc_nulls_first() for c in df.columns]
        return P.profile_table(df, order, bins=bins, counts=counts).select(F.lit(name).alias("source"), "*")

    def profile_alone(name: str) -> DataFrame:
        df = _open(spark, source_dir, name)
        counted[name] = df, P.numeric_bins(df), cut_lineage(P.value_counts(df, P.text_columns(df)))
        return profile(name, *counted[name])

    counted: dict[str, tuple[DataFrame, DataFrame | None, DataFrame]] = {}
    names = table_names(spark, source_dir) if names is None else names
    parts, status, sheets = [], [], []
    for name in names:
        part, error = _attempt(lambda: profile_alone(name))
        status.append((name, "status", None, "failed" if error else "ok", None, error))
        if part is not None:
            parts.append(part)
            sheets += [counted[name]] if name in SHEETS else []
    if sheets:
        stacked = union_by_name([df for df, *_ in sheets])
        parts.append(profile("all_sheets", stacked, *_added_up(stacked, sheets)))
        status.append(("all_sheets", "status", None, "ok", None, None))
    parts.append(spark.createDataFrame(
        status, "source string, section string, column string, metric string, value double, text string"))
    return reduce(DataFrame.unionByName, parts)


def find_table_links(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Columns of different tables in a folder that share values, to see which can be joined.

    Returns ``table_a, column_a, table_b, column_b, n_values, n_shared,
    max_rows_b`` (see :func:`peloton.operators.reconcile.column_links`).
    ``out``/report has the rows and columns of each table found, or its whole error.
    """
    counts, report = [], []
    for name in table_names(spark, source_dir):
        found, error = _attempt(lambda: R.column_values(read_stored(spark, source_dir, name), name))
        if error is None:
            stored = read_stored(spark, source_dir, name)
            report.append((name, stored.count(), len(stored.columns), None))
            counts.append(found)
        else:
            report.append((name, None, None, error))
    spark.createDataFrame(report, "table string, n_rows bigint, n_columns int, message string").write.parquet(
        f"{out}/report")
    empty = spark.createDataFrame([], "table string, kind string, column string, value string, n bigint")
    return R.column_links(reduce(DataFrame.unionByName, counts, empty))
