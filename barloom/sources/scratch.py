"""Scratch space in the cluster's shared checkpoint directory.

Reused results are materialized there as Parquet. This truncates their lineage in a way that survives executor loss,
and gives Spark accurate size statistics, so they are broadcast only when small.
Aggregates that are joined back to rows with a hot key are materialized too: Spark splits a skewed join only when
both sides come directly from a shuffle.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.encoding import encoded
from barloom.sources.files import HadoopPath


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


class ScratchDirectory:
    """A new scratch directory, deleted when its ``with`` block exits, or otherwise when the application ends."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_root(spark).rstrip('/')}/barloom-{uuid.uuid4().hex}"
        self._own = HadoopPath(spark, self.folder)
        self._own.file_system.mkdirs(self._own.path)
        self._own.file_system.deleteOnExit(self._own.path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet in this directory and return a DataFrame that reads them back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        encoded(rows).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        self._own.file_system.delete(self._own.path, True)
        self._own.file_system.cancelDeleteOnExit(self._own.path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that is deleted when the application ends."""
    return ScratchDirectory(rows.sparkSession).keep(rows)
