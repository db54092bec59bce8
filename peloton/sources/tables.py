"""Scans of the source tables, always with explicit schemas.

Sources are Parquet tables named after the sheet they hold (``stage_results``,
``rider_infos``, ``rider_urls``, ``team_urls``, ``results_export``) inside one
source folder.  Every read uses the declared schema, so the vectorised reader
prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peloton import schemas
from peloton.functions import season_of


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one source table with its declared schema (no inference)."""
    schema = schema or schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(source_path(source_dir, name))


def read_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table with the columns and types that its files have, for reports on its layout."""
    return spark.read.parquet(source_path(source_dir, name))


def with_season(df: DataFrame) -> DataFrame:
    """Add ``season`` (int) parsed from the sheet name in ``source_file``."""
    return df.withColumn("season", season_of("source_file"))


def season_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """All season result sheets as one typed table, season first.

    Rows whose sheet name carries no season are left out; count them with
    :func:`unseasoned_rows`.
    """
    df = with_season(read_source(spark, source_dir, "stage_results"))
    cols = ["season"] + [f.name for f in schemas.STAGE_RESULTS.fields]
    return df.where(F.col("season").isNotNull()).select(*cols)


def season_scan_to(spark: SparkSession, source_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write :func:`season_scan` to ``out``/rows and, in the same pass, count what it leaves out.

    Returns the stored rows and a report of one row, also in ``out``/report:
    ``n_rows, n_without_season, sheets_without_season``.
    """
    df = with_season(read_source(spark, source_dir, "stage_results"))
    kept, dropped = Observation("kept"), Observation("dropped")
    seasoned = F.col("season").isNotNull()
    rows = (df.observe(kept, F.count_if(seasoned).alias("n_rows"))
            .observe(dropped, F.count_if(~seasoned).alias("n_rows"),
                     F.coalesce(F.array_sort(F.collect_set(F.when(~seasoned, F.coalesce("source_file", F.lit(""))))),
                                F.array()).alias("sheets"))
            .where(seasoned).select("season", *schemas.STAGE_RESULTS.names))
    rows.write.parquet(f"{out}/rows")
    report = spark.createDataFrame(
        [(kept.get["n_rows"], dropped.get["n_rows"], list(dropped.get["sheets"]))],
        "n_rows bigint, n_without_season bigint, sheets_without_season array<string>")
    report.write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/rows"), spark.read.parquet(f"{out}/report")


def unseasoned_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report of result rows whose sheet name yields no season, per sheet."""
    df = with_season(read_source(spark, source_dir, "stage_results"))
    return (df.where(F.col("season").isNull())
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")))


def column_names(headers: Iterable[str]) -> dict[str, str]:
    """A column name for every header; headers that differ only by case get different ones.

    Spark takes ``team`` and ``Team`` for one column.  Of such headers the last
    in code-point order, which has most small letters, keeps its name; the
    others get a number: ``Team_2``.
    """
    names, taken = {}, {header.lower() for header in headers}
    for header in sorted(set(headers), reverse=True):
        name, number = header, 2
        if header.lower() in {known.lower() for known in names}:
            while f"{header}_{number}".lower() in taken:
                number += 1
            name = f"{header}_{number}"
            taken.add(name.lower())
        names[header] = name
    return names


def header_of(field: T.StructField) -> str:
    """The name that a column had in its source, whatever it is called now."""
    return (field.metadata or {}).get("header", field.name)


def pick(df: DataFrame, headers: dict[str, str], schema: T.StructType) -> DataFrame:
    """The columns with these original headers, exactly, under their names in ``schema``; missing ones are null."""
    there = {header_of(field): field.name for field in df.schema.fields}
    return df.select(*((F.col(f"`{there[header]}`") if header in there else F.lit(None)).cast(schema[name].dataType).alias(name)
                       for header, name in headers.items()))


def _common_type(types: list[T.DataType]) -> T.DataType:
    """The type that holds all values: numbers widen to numbers, anything else that clashes to text."""
    whole = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if len(set(types)) == 1:
        return types[0]
    if all(isinstance(t, whole) for t in types):
        return T.LongType()
    # A double can't hold every 64-bit integer, so long columns beside doubles become text.
    if all(isinstance(t, (*whole[:3], T.FloatType, T.DoubleType)) for t in types):
        return T.DoubleType()
    return T.StringType()


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack tables of differing layouts by exact column name, without losing values.

    Missing columns become null.  Names that differ only by case stay apart
    (see :func:`column_names`); :func:`header_of` tells the original one.
    Columns whose types clash are widened, to text if need be.
    """
    types: dict[str, list[T.DataType]] = {}
    for df in frames:
        for field in df.schema.fields:
            types.setdefault(header_of(field), []).append(field.dataType)
    names = column_names(types)

    def aligned(df: DataFrame) -> DataFrame:
        there = {header_of(field): field.name for field in df.schema.fields}
        return df.select(*(
            (F.col(f"`{there[header]}`") if header in there else F.lit(None)).cast(_common_type(kinds))
            .alias(names[header], metadata={"header": header} if names[header] != header else {})
            for header, kinds in types.items()))

    return reduce(DataFrame.union, map(aligned, frames))


SHEET_SOURCES = ["rider_infos", "rider_urls", "team_urls", "stage_results"]


def table_names(spark: SparkSession, source_dir: str) -> list[str]:
    """The tables in a folder, each a file or folder named ``<name>.parquet``.  Nothing but the listing is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source_dir).inputFiles())
    parts = {part for path in files for part in unquote(path).split("/") if part.endswith(".parquet")
             and not part.startswith("part-")}
    return sorted(part.removesuffix(".parquet") for part in parts)


def try_read(spark: SparkSession, source_dir: str, name: str):
    """(DataFrame, None) when every file of the source can be opened, else (None, message)."""
    try:
        df = read_source(spark, source_dir, name)
        df.agg(F.count(F.lit(1))).first()  # opens each file, reading no column
        return df, None
    except Exception as exc:  # a failing source is reported, not fatal
        return None, f"{type(exc).__name__}: {exc}"


def combined_sources_scan(spark: SparkSession, source_dir: str,
                          names: list[str] | None = None) -> DataFrame:
    """The sheet-like sources stacked by column name, tagged with ``source``.

    One scan per distinct layout; an unreadable source is excluded whole (see
    :func:`source_load_report`).
    """
    frames = []
    for name in names or SHEET_SOURCES:
        df, _ = try_read(spark, source_dir, name)
        if df is not None:
            frames.append(df.select(F.lit(name).alias("source"), "*"))
    stacked = union_by_name(frames)
    first = ["source"] + [f.name for f in schemas.STAGE_RESULTS.fields]
    rest = [c for c in stacked.columns if c not in first]
    return stacked.select(*[c for c in first if c in stacked.columns], *rest)


def source_load_report(spark: SparkSession, source_dir: str,
                       names: list[str] | None = None) -> DataFrame:
    """Per source: read status, row count and column count.

    Row counts come from one aggregate per readable source; the driver only
    receives one small row per source.
    """
    names = names or ["rider_infos", "rider_urls", "team_urls", "stage_results", "results_export"]
    schema = "source string, status string, n_rows bigint, n_columns int, message string"
    parts = []
    for name in names:
        df, err = try_read(spark, source_dir, name)
        if df is None:
            parts.append(spark.createDataFrame([(name, "failed", None, None, err)], schema))
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("source"), F.lit("ok").alias("status"), "n_rows",
            F.lit(len(spark.read.parquet(source_path(source_dir, name)).columns)).alias("n_columns"),
            F.lit(None).cast("string").alias("message")))
    return reduce(DataFrame.unionByName, parts)
