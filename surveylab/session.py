"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    folder. Jobs write their tables and stream checkpoints below it, so it
    must be a path that every executor can reach.
    """
    path = configured_checkpoint_dir(spark)
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running surveylab jobs"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    path = configured_checkpoint_dir(spark)
    if not path:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        path = fallback
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/surveylab/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it.

    Used before iterative work (boosting rounds, tree levels) so that a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
