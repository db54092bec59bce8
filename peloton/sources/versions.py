"""Tables that are replaced together, so that readers always find a whole version.

A set of tables has two folders, which take turns.  A new version goes to the
folder that isn't published, and counts once a line of the log ``published``
names it.  A run that stops halfway thus leaves the last version as it was, and
reruns leave no further copies.  What was read from a version stays readable
until the next but one is written.  Only one job at a time may write a set.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peloton.sources import sinks

LOG_SCHEMA = "version long, folder string, source string, published_at timestamp"


def published(spark: SparkSession, root: str) -> Row | None:
    """The last version's log line, or None if there is none yet."""
    if not sinks.table_exists(spark, f"{root}/published"):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/published").orderBy(F.desc("version")).first()


def replace_tables(spark: SparkSession, root: str, write: Callable[[str], None], source: str = "") -> str:
    """Let ``write`` fill a folder with the new tables, publish it and return its path.

    Nothing is published if ``write`` raises.  ``source`` may say what the
    tables were made from.
    """
    last = published(spark, root)
    number = last.version + 1 if last else 1
    folder = f"{root}/{'odd' if number % 2 else 'even'}"
    write(folder)
    line = spark.range(1).select(F.lit(number).cast("long").alias("version"), F.lit(folder).alias("folder"),
                                 F.lit(source).alias("source"), F.current_timestamp().alias("published_at"))
    line.write.mode("append").parquet(f"{root}/published")
    return folder


def file_marks(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of change of all files at ``paths``; no file is opened."""
    files: DataFrame = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    n, mark = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{n}:{mark}"
