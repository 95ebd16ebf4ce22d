"""Session helpers: a tuned builder and a shared work folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for the naive timestamps, adaptive
# execution for runtime broadcast conversion, partition coalescing and skew splits.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per shuffle partition and per input split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, cores: int) -> dict:
    """Shuffle and split sizes for a run reading ``input_bytes`` on ``cores`` cores.

    Starts with enough shuffle partitions that each holds about 256 MB of the
    input (at least two waves of tasks), and lets adaptive execution coalesce
    small ones and split skewed ones at run time.
    """
    partitions = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "fundlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is read, never
    replaced. Only a local session without the setting gets a fresh folder of
    its own (as in tests).
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fundlake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_version(path: str) -> str:
    """A folder under ``path`` for a new version of a table; later calls sort after earlier ones."""
    return f"{path}/version-{time.time_ns():020d}"


def newest_version(spark: SparkSession, path: str, up_to: str | None = None) -> str | None:
    """The newest completely written version under ``path``, or None.

    ``up_to`` leaves out folders whose name sorts after it.
    """
    if not path_exists(spark, path):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())
    return next((f for f in reversed(folders) if (up_to is None or f.rpartition("/")[2] <= up_to)
                 and path_exists(spark, f"{f}/_SUCCESS")), None)


def stage(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (eagerly) in the session's checkpoint folder, cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
