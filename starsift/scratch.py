"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _local_folder(
            sc.master
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and supports pruning."""
    path = new_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(storage.literal(path))


def _local_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="starsift-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
