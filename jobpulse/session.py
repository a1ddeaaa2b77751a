"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC event time, adaptive execution (runtime partition coalescing
# and skew-join splitting) and Arrow for Python hand-offs such as channel publishing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Bytes of rows that Spark hands to a Python worker at once.  Its own limit lets a batch of long texts take
#: 64 MB, several times over in every running task.
BATCH_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str | None = None, app_name: str = "jobpulse",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``DEFAULT_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for state tables and lineage cuts: the session's checkpoint folder.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) and must be
    on storage every executor can reach.  The jobs never choose a machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running "
                           "stateful or iterative jobs")
    return folder.rstrip("/")


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed Spark write (its ``_SUCCESS`` marker exists)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    marker = hadoop.Path(path.rstrip("/") + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def materialize(spark: SparkSession, df):
    """``df`` written once as Parquet under the session's work folder and read back.

    Used for small intermediate tables (such as the distinct-tag stem dictionary) that several
    branches of a job read: they are computed in one pass, and the optimizer cannot push filters
    from those branches into them.  Each call writes a new folder under ``<work>/materialized``.

    From the first call on, the session passes at most ``BATCH_BYTES`` at once to Python workers, unless it
    has a limit of its own.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    path = f"{work_dir(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def files_fingerprint(spark: SparkSession, pattern: str) -> tuple:
    """(path, size, modification time) of the files matching a glob ``pattern``, from one
    file-system listing (no data or footers are read)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return tuple(sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in found))
