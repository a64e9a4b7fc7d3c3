"""Session settings and shared-storage locations.

Jobs that write tables, checkpoints or staging data put them under the folder
the cluster names in ``spark.checkpoint.dir``: that folder is shared by all
executors and survives the loss of any of them. A session without that setting
only gets a private folder when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "heatwatch", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with adaptive execution on and UTC as the session time zone.

    ``conf`` adds or overrides settings, for example ``{"spark.sql.shuffle.partitions": "400"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update({k: str(v) for k, v in (conf or {}).items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution is on inside.

    Spark turns it off in the session of a stream with state, whose own shuffles must
    keep their partitions, and then ignores ``rebalance`` hints. The rows that such a
    stream hands to ``foreachBatch`` are past its state, so writing them may use it.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Private folders handed to local-mode sessions without a checkpoint setting.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. When it is unset, a local-mode session
    gets a fresh private folder, the same one for the life of its context; a
    cluster session raises, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        if sc.applicationId not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="heatwatch-")
        return _LOCAL_ROOTS[sc.applicationId]
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it doesn't exist."""
    fs, p = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and cut its lineage.

    The data is written to reliable storage, so losing an executor afterwards
    does not force recomputation of everything before this point.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
    return df.checkpoint(eager=True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()
