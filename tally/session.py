"""Session helpers.

Library functions never create or configure a session: they take the caller's.
`local_session` exists for tests and small local runs only.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tally") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and jobs' own output.

    On a cluster this is `spark.checkpoint.dir` (or a directory given to
    `SparkContext.setCheckpointDir`), which must name a folder every executor can reach;
    jobs refuse to run without one. Only on a local master with neither set (as in
    tests) is a fresh local folder taken and given to `setCheckpointDir`.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tally-ckpt-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint root for one job's own output; callers pass a
    name unique to the run."""
    return os.path.join(checkpoint_root(spark), name)


def stored(frame: DataFrame) -> DataFrame:
    """`frame`, written once as Parquet under the checkpoint root and read from there.

    What follows starts from the files: nothing before is computed again, also not when
    an executor is lost, and Spark knows the table's size.
    """
    path = scratch_folder(frame.sparkSession, f"table-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
