"""Read-only plans for inspecting staged bars before a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import merge
from barloom.schemas import BAR_KEY
from barloom.sources.tables import Tables


def dedupe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each staged batch by bar key, keeping the first row and counting rows and distinct versions."""
    return merge.deduplicate_within_batches(Tables(spark, data_dir)["staged_bars"])


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid staged rows that a merge would insert and update, per instrument and policy."""
    tables = Tables(spark, data_dir)
    return merge.compute_expected_merge_counts(
        _valid_rows(tables), _read_candidate_bars(tables)
    )


def new_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that a merge would insert, each with its source ``stage_id`` and staged row count."""
    return _join_staged_keys_to_stored(Tables(spark, data_dir), "left_anti")


def matched_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged keys that are already stored. A merge skips or overwrites these, depending on its policy."""
    return _join_staged_keys_to_stored(Tables(spark, data_dir), "left_semi")


def preview_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars whose values an overwrite would change, with old and new values."""
    tables = Tables(spark, data_dir)
    return merge.find_corrections(
        merge.deduplicate_by_bar_key(_valid_rows(tables)), _read_candidate_bars(tables)
    )


def _valid_rows(tables: Tables) -> DataFrame:
    return merge.filter_valid_rows(
        merge.with_reject_reason(
            tables["staged_bars"], tables["instruments"], tables["imports"]
        )
    )


def _read_candidate_bars(tables: Tables) -> DataFrame:
    return tables.bars_near(tables["staged_bars"])


def _join_staged_keys_to_stored(tables: Tables, how: str) -> DataFrame:
    deduplicated_bars = merge.deduplicate_by_bar_key(_valid_rows(tables))
    return deduplicated_bars.join(_read_candidate_bars(tables), BAR_KEY, how).select(
        *BAR_KEY, "stage_id", "row_count"
    )
