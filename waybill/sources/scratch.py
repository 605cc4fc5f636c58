"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.folders import Folder, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless running in local mode."""
    context = spark.sparkContext
    current_folder = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_folder
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="waybill-")
    if not current_folder:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark))


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise the path of a new scratch folder."""
    return path or create_scratch_folder(spark).path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for results that are read back in full."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, folder: Folder | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize a DataFrame to Parquet, enabling column pruning and accurate size statistics."""
    spark = spark or df.sparkSession
    path = (folder or create_scratch_folder(spark)) / uuid4().hex
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
