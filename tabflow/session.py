"""Spark session helpers and the shared work folder.

Jobs that persist intermediate tables, models or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is read from the session; only a local-mode session without one gets
a fresh private folder, so the library also works in tests and notebooks.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_LOCAL_FOLDER_KEY = "tabflow.local.work.dir"


def build_session(app_name: str = "tabflow", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is used only when given; on a cluster it is normally
    set by the cluster's own configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, models and checkpoints.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset and the
    session runs in local mode, a private folder is created and registered;
    on a cluster an unset value is an error, because a machine-local folder
    would not be visible to the executors.  The folder is also registered as
    the SparkContext's checkpoint folder for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = (spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
            or spark.conf.get(_LOCAL_FOLDER_KEY, None))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "the driver and all executors")
        root = tempfile.mkdtemp(prefix="tabflow-")
        spark.conf.set(_LOCAL_FOLDER_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder (not created)."""
    root = checkpoint_root(spark)
    return os.path.join(root, *parts) if "://" not in root else "/".join([root.rstrip("/"), *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
