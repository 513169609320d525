"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import SparkSession

from cabledger.sources.files import Location, WorkFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cabledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> WorkFolder:
    """Create a folder in the checkpoint directory, deleted on application exit at the latest."""
    scratch_dir = WorkFolder(Location(spark, get_checkpoint_dir(spark)), "cabledger")
    scratch_dir.remove_at_exit()
    return scratch_dir
