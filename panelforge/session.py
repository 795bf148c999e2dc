"""Session helpers: configuration, the shared checkpoint folder, scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  On a cluster that setting must
    name storage every executor can reach.  When it is unset on a local
    master (as in unit tests) a fresh temporary folder becomes the context's
    checkpoint folder instead; the setting itself is static and is not
    changed.
    """
    sc = spark.sparkContext
    path = _conf(spark, "spark.checkpoint.dir")
    if path is None:
        current = sc.getCheckpointDir()
        if current:
            return current
        master = _conf(spark, "spark.master") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running "
                "jobs that checkpoint."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelforge-ckpt-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for a written table."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/panelforge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    The data is written to the shared checkpoint folder, so a lost executor
    does not force the whole upstream plan (often a scan of every spending
    line) to run again.  Used before a DataFrame is read by several actions.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(app: str = "panelforge", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested under."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PANELFORGE_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()
