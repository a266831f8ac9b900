"""Spark session construction and the shared working folder for stored outputs."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loadcast",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off; ``extra`` adds or overrides settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    # the setting itself: getCheckpointDir() is a folder below it that no later session finds again
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="loadcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder, so later steps neither recompute nor lose it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def input_state(spark: SparkSession, source: str) -> str:
    """Names, sizes, file counts and change times of the tables in ``source``, without reading them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return ""
    tables = []
    for entry in fs.listStatus(path):
        size = fs.getContentSummary(entry.getPath())
        tables.append((entry.getPath().getName(), size.getLength(), size.getFileCount(), entry.getModificationTime()))
    return repr(sorted(tables))


def work_path(spark: SparkSession, job: str, source: str, follow: bool = True) -> str:
    """A stable folder for the stored output of ``job`` run over the input folder ``source``.

    The same job over the same input always maps to the same folder, in later sessions too, which is
    what lets a rerun find and skip the parts it already stored. Changed tables map to a new folder, so
    nothing fitted or stored earlier hides them. With ``follow`` off the folder stays the same, for
    jobs that pick up new rows themselves.
    """
    state = input_state(spark, source) if follow else ""
    tag = hashlib.md5((source.rstrip("/") + state).encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/loadcast/{job}-{tag}"
