"""Spark session settings and shared-storage helpers.

Every job in this library is a lazy DataFrame plan. The settings below are the
ones the plans are written for: adaptive execution (runtime partition
coalescing, skew-join splitting and broadcast conversion behind a size check),
UTC session time and ANSI SQL, so that dirty input goes through the ``try_*``
functions instead of failing a task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Folders that ``materialize`` wrote and ``release_stored`` has not removed yet.
_STORED: list[str] = []


def build_session(
    master: str = "local[*]",
    app_name: str = "notaflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for intermediate tables and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, so tests can run.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="notaflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the shared folder, for one run of one job.

    Spark's writers create it, on whatever storage the shared folder lies.
    """
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and continue from the stored copy.

    Used where a job reads the same intermediate result several times (a
    bound or threshold first, then the rows): the upstream work runs once,
    later steps read only the columns they need, and a lost executor re-reads
    the stored copy instead of recomputing it. ``release_stored`` removes the
    copies once the results that read them are written.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    _STORED.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_stored(spark: SparkSession) -> int:
    """Delete the intermediate copies that ``materialize`` wrote in this process; returns how many."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    released = 0
    while _STORED:
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        released += bool(path.getFileSystem(hadoop_conf).delete(path, True))
    return released
