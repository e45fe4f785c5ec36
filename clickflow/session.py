"""Session helpers: a tuned builder for stand-alone runs and the shared work folder.

Library functions never create their own session; they take the caller's.  Jobs that must
persist intermediate state (stream checkpoints, state tables, staged replays) put it under
the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "clickflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    ``master`` and ``shuffle_partitions`` are set only when given, so under spark-submit
    the cluster's own settings apply.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time, and skew
    handling splits oversized join partitions.  The session time zone is UTC, so text
    renderings of timestamps are stable; the jobs themselves compute days from epoch values
    and do not depend on it.
    """
    builder = SparkSession.builder
    if master:
        # Left unset, the master comes from spark-submit or the cluster's defaults.
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state, as configured on the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    single-machine (``local``) session without one gets a scratch folder; any other session
    raises, since a machine-local default would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to ask for; its own scratch
        # folder is as durable as the session itself.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clickflow-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder for checkpoints and state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or set ``default`` when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, default)
        root = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/clickflow/{job}-{uuid.uuid4().hex[:12]}"
