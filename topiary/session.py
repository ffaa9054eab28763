"""Session-level helpers: where jobs may write intermediate tables and checkpoints.

Jobs that materialise data (vocabulary and vector tables, streaming checkpoints, model files) write
under the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``. A cluster session
without that setting is refused, since executors on other hosts could not read a machine-local folder;
only a session that runs on a single machine gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; also makes it the RDD checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        return configured.rstrip("/") if configured else current.rsplit("/", 1)[0]
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        # A single-machine session: its one process is the only reader, so a private folder of
        # this run is shared enough.
        configured = tempfile.mkdtemp(prefix="topiary-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one job's own tables."""
    return f"{checkpoint_root(spark)}/topiary-work/{name}-{uuid.uuid4().hex}"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose last write was completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
