"""Where jobs keep the tables they write.

Jobs that persist data (warehouse tables, training tables, saved models,
stream checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the running session; a
folder is only created here when it is unset and Spark runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Layout version of the stored state; a change of layout starts fresh state.
STATE_VERSION = 2


# Session settings recommended for these jobs.  Static size estimates can
# mark a large fact table as small enough to broadcast; with the static
# threshold off, only adaptive execution broadcasts, and only a side whose
# materialised size it has measured.  Skewed partitions are split at run
# time, and small shuffle outputs are coalesced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    sc = getattr(spark, "sparkContext", None)
    if not d and sc is not None:
        d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="peloton-")
    if sc is not None:
        sc.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def work_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for tables derived from one source folder.

    The folder name carries a digest of the source path so that jobs over
    different inputs never share state.
    """
    key = hashlib.md5(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "peloton", f"v{STATE_VERSION}", key, *parts])


def run_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder for artefacts of this Spark application (models, scored rows).

    Scoped by application id so a later application never reads artefacts
    fitted by an earlier one; restartable state uses :func:`work_dir`.
    """
    sc = getattr(spark, "sparkContext", None)
    app = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "app")
    return work_dir(spark, source_dir, "runs", app, *parts)


def new_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    """A folder for one run's output, which no other run writes to."""
    return work_dir(spark, source_dir, name, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable by pointing it at the shared folder."""
    d = shared_dir(spark)
    sc = getattr(spark, "sparkContext", None)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)


def new_table(spark: SparkSession) -> str:
    """A path in the shared folder that no other table has."""
    return "/".join([shared_dir(spark), "peloton", "tables", uuid.uuid4().hex])


def cut_lineage(df):
    """Materialise a DataFrame as a Parquet table in the shared checkpoint folder.

    Reading the table back starts a fresh lineage, survives executor loss
    and gives the planner real sizes.  Each call writes a new uniquely named
    folder; nothing is ever removed here.
    """
    spark = df.sparkSession
    path = new_table(spark)
    df.write.parquet(path)
    return spark.read.parquet(path)
