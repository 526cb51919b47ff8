"""Session settings the jobs rely on.

Every job computes times in UTC.  ``configure`` pins the session zone and
turns on adaptive execution; it leaves any setting the cluster already made
alone, except the time zone, which the jobs' results depend on.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin UTC and enable adaptive query execution on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tidemark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_FALLBACK_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach; without it the job stops.  Only a local session
    takes a fresh temporary folder, once per application (the setting itself
    cannot change at runtime).  The SparkContext's checkpoint directory is
    pointed there when it has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        app = spark.sparkContext.applicationId
        root = _FALLBACK_ROOTS.get(app)
        if root is None:
            root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
            _FALLBACK_ROOTS[app] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{os.getpid()}-{next(_COUNTER)}-{os.urandom(4).hex()}")


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from
    the written copy (a reliable checkpoint, never a local one): later jobs
    over it neither recompute its plan nor depend on lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
