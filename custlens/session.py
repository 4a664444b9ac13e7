"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics (bad casts raise), adaptive
# execution with skew-join splitting, and zone-less timestamps.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "custlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster pass ``master=None`` and let the launcher decide; size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, checkpoints and stream progress of the jobs live below it, so
    that they survive the loss of any executor.  A session without it gets a
    fresh folder if it runs on this machine alone, and an error on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="custlens-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Default location of a job's output table ``name`` under the shared folder.

    ``source`` (the input folder) keeps outputs of different inputs apart, so
    an upsert table never mixes rows derived from two data sets.
    """
    if source is None:
        return f"{shared_dir(spark)}/custlens/tables/{name}"
    import hashlib
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/custlens/tables/{tag}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/custlens/runs/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be opened by Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, on any file system that Spark writes."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).create(hadoop_path, True).close()
