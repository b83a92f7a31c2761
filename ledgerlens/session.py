"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Statement extracts are wide (153 columns); above this many fields Spark turns
        # off whole-stage code generation and vectorised Parquet reads.
        .config("spark.sql.codegen.maxFields", "1000")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach; jobs write
    their intermediate tables, streaming checkpoints and outputs below it.  Only when
    the session has no such setting (a laptop or a test) is a fresh local folder
    created and registered as the checkpoint directory.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root:
            if context.master.split("[")[0] != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="ledgerlens-")
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Compute ``df`` once and return it read back from a reliable checkpoint in the
    shared checkpoint folder.

    Used where one small intermediate (per-score counts, per-value multiplicities)
    feeds several branches of a plan: every branch then reads the checkpoint instead
    of re-deriving it from the inputs, and a lost executor recovers from the files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
