"""Session helpers: the shared folder for checkpoints and stored tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if path:
        # setCheckpointDir(d) checkpoints into d/<application uuid>; the
        # shared folder is d itself, which outlives this application.
        return path.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``), stream checkpoints and the
    default table store all live under it, so that lost executors can be
    replaced without losing committed work.
    """
    path = _configured_dir(spark)
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to find; its own
        # scratch folder is shared by all of its (local) executors.
        path = tempfile.mkdtemp(prefix="lendlake-")
        spark.sparkContext.setCheckpointDir(path)
        path = _configured_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    if not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)
