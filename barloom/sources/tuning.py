"""Temporary Spark configuration overrides that tune task sizes for a job. These settings never affect results."""

from __future__ import annotations

import threading
from collections import ChainMap
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CODEC_CONF = "spark.sql.parquet.compression.codec"
_MAX_SHUFFLE_PARTITIONS = 8192
# Spark reports a far larger estimate when a DataFrame's size is unknown.
_MAX_PLAUSIBLE_BYTES = 2**50

_lock = threading.Lock()
_active_overrides: dict[
    SparkSession, tuple[dict[str, str | None], list[Mapping[str, int | str]]]
] = {}


def estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def known_bytes(rows: DataFrame) -> int:
    """Return the estimated size of ``rows`` in bytes, or 0 if it is unknown."""
    estimate = estimated_bytes(rows)
    return estimate if estimate < _MAX_PLAUSIBLE_BYTES else 0


def limit_task_size(
    spark: SparkSession, *inputs: DataFrame, split_bytes: int = SPLIT_BYTES
) -> AbstractContextManager[None]:
    """Temporarily cap task size so that the task count scales with ``inputs``. Stricter session settings are kept.

    Bars are fifteen times larger in memory than in Parquet, so tasks of Spark's default size would spill. Scratch
    tables use the same compression codec as the store, unless the session configures one.
    """
    input_bytes = sum(map(known_bytes, inputs))
    num_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        _MAX_PARTITION_BYTES_CONF: min(
            _get_conf_bytes(spark, _MAX_PARTITION_BYTES_CONF), split_bytes
        ),
        _OPEN_COST_CONF: min(_get_conf_bytes(spark, _OPEN_COST_CONF), 64 * 2**10),
        _LISTING_PARALLELISM_CONF: min(
            int(spark.conf.get(_LISTING_PARALLELISM_CONF)),
            2 * spark.sparkContext.defaultParallelism,
        ),
        _ADVISORY_PARTITION_SIZE_CONF: min(
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF), 2 * split_bytes
        ),
        _SHUFFLE_PARTITIONS_CONF: max(
            num_partitions, min(4 * input_bytes // split_bytes, _MAX_SHUFFLE_PARTITIONS)
        ),
        _CODEC_CONF: spark.conf.get(_CODEC_CONF, None) or "zstd",
    }
    return _override_conf(spark, settings)


def use_small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the advisory shuffle partition size, for tasks that hold several copies of each row."""
    return _override_conf(
        spark,
        {
            _ADVISORY_PARTITION_SIZE_CONF: min(
                _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF), SPLIT_BYTES // 2
            )
        },
    )


def disable_arrow_batch_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, since checking their byte size after every row is costly."""
    limits = {"maxBytesPerBatch": 2**31 - 1, "maxRecordsPerBatch": 10_000}
    return _override_conf(
        spark,
        {f"spark.sql.execution.arrow.{name}": value for name, value in limits.items()},
    )


def allow_co_partitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip the shuffle when both sides are co-partitioned on a subset of the join keys."""
    return _override_conf(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": False}
    )


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(setting))


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Override session settings. Threads may enter and exit in any order; the last exit restores the originals."""

    def apply_effective_conf() -> None:
        for name, value in ChainMap(*reversed(overrides), original_settings).items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    with _lock:
        original_settings, overrides = _active_overrides.setdefault(spark, ({}, []))
        original_settings.update(
            {
                name: spark.conf.get(name, None)
                for name in settings
                if name not in original_settings
            }
        )
        overrides.append(settings)
        apply_effective_conf()
    try:
        yield
    finally:
        with _lock:
            overrides.remove(settings)
            if not overrides:
                del _active_overrides[spark]
            apply_effective_conf()
