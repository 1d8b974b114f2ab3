"""Utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SPLIT_BYTES = 128 * 2**20
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def build_multi_path_glob(base_dir: str, names: Sequence[str]) -> str:
    """Build one glob for several paths in ``base_dir``. ``names`` must not contain commas, colons or glob characters.

    A slash inside the braces makes Hadoop look up each path directly instead of listing the whole directory.
    """
    return f"{escape_glob(base_dir)}/{{{','.join(f'./{name}' for name in names)}}}"


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._name = spark, path

    @cached_property
    def path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._name)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> HadoopPath:
        """Return a child path that reuses this path's file system to avoid extra JVM calls."""
        child_path = HadoopPath(self._spark, f"{self._name}/{name}")
        child_path.file_system = self.file_system
        return child_path

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self.file_system.makeQualified(self.path).toUri().getPath()

    def child_names(self) -> list[str]:
        return self._names(self.file_system.listStatus(self.path))

    def existing(self, names: Sequence[str]) -> list[str]:
        """Return the relative paths that exist, using one glob call. They must be valid for ``build_multi_path_glob``."""
        base_dir = self.file_system.makeQualified(self.path).toString().rstrip("/")
        statuses = self.file_system.globStatus(
            HadoopPath(self._spark, build_multi_path_glob(base_dir, names)).path
        )
        if statuses is None:
            return []
        matched_names = self._names(statuses, base_dir)
        if len(set(matched_names).intersection(names)) == len(statuses):
            return matched_names
        # The file system returned the paths in a different form than requested, so check each one individually.
        return [name for name in names if self.child(name).exists()]

    def _names(self, statuses: JavaObject, base_dir: str | None = None) -> list[str]:
        """Extract relative paths from ``statuses``, concatenating them in the JVM to avoid one Py4J call per entry."""
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        base_dir = base_dir or paths[0].toString().rpartition("/")[0]
        return f",{joined_paths}".split(f",{base_dir}/")[1:]

    def size_in_bytes(self) -> int:
        return self.file_system.getContentSummary(self.path).getLength()

    def copy_to(self, target: HadoopPath) -> None:
        """Copy a file or directory to ``target``. Local checksum files are skipped, as some names cannot have one."""
        source_fs = (
            self.file_system.getRawFileSystem()
            if self.file_system.getScheme() == "file"
            else self.file_system
        )
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        hadoop_conf = source_fs.getConf()
        file_util.copy(
            source_fs, self.path, target.file_system, target.path, False, hadoop_conf
        )

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def spread(
    df: DataFrame, path: str, *key_cols: str, split_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Repartition by ``key_cols`` ahead of expensive work, but only if ``path`` has too few splits to use all cores."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key_cols)
        if HadoopPath(spark, path).size_in_bytes() < parallelism * split_bytes
        else df
    )
