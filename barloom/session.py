"""A Spark session tuned for these jobs. Results never depend on its settings, so any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Bars compress to under ten bytes each, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Writing many date partitions incurs per-file overhead, so keep even small shuffles parallel across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Listing a large batch of small files would otherwise launch one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Imports and streams reuse a few hundred generated classes per batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
