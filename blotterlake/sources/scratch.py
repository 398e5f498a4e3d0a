"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import posixpath
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    If that setting is missing, local sessions fall back to a temporary directory. Clusters have no safe
    default, because temporary directories are not shared between nodes.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, "")
    app_dir = sc.getCheckpointDir()
    if app_dir and posixpath.dirname(app_dir).endswith(
        urlparse(shared_dir).path.rstrip("/")
    ):
        return app_dir
    if not shared_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="blotterlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputing it in a plan that reads it several times."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in scratch space and read it back.

    Use this in iterative jobs: a checkpoint inherits its plan's size estimate, which compounds with every
    join, whereas Parquet files give the optimizer the actual size.
    """
    scratch_path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
