"""Session settings and the shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins and coalesces
# shuffle partitions at run time, and splits skewed join partitions. Shuffles start from
# many partitions and are coalesced to about 128 MB each, so the same settings serve a
# small test folder and a table of many terabytes; dates are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# With it, Spark removes an action's shuffle files when the action ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What Python functions are handed at once. Spark and the worker each hold a few such batches per task.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
STEP_CONF = {FREE_SHUFFLES: "true", BATCH_BYTES: "4m"}


# A task of a shuffle of report lines takes about so many, some 250 MB in memory.
ROWS_PER_TASK = 1_000_000


def tasks_for(n_rows: int) -> int:
    """How many tasks a shuffle of so many report lines needs, so that a task's share doesn't grow with the table."""
    return max(1, math.ceil(n_rows / ROWS_PER_TASK))


def build_session(master: str | None = None, app_name: str = "paddock", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Where neither is set, a local
    session gets a folder of its own; on a cluster that is an error, since executors could not share it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="paddock-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's written outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_step(table: DataFrame, path: str) -> DataFrame:
    """Writes a table that later steps start from, frees the shuffles that led to it, and reads it back."""
    spark = table.sparkSession
    before = {key: spark.conf.get(key) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        table.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(table.schema).parquet(path)
