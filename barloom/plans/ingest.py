"""Checks on source files (``import_files``) and their raw lines (``import_lines``), each covering one import step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from barloom.operators import vendor_csv
from barloom.operators.hashing import content_hashes, repeated_sources
from barloom.schemas import DATE_COL, TIMESTAMP_COL, MINUTE_COL, VALUE_COLUMNS
from barloom.sources.scratch import ScratchDirectory, keep
from barloom.sources.tables import Tables


def check_import_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's time zone and merge policy with defaults applied, and whether it is refused before reading."""
    checked_df = vendor_csv.checked_requests(Tables(spark, data_dir)["import_files"])
    return checked_df.select(
        "file_id", "input_timezone", "merge_policy", "refused", "error_code"
    )


def vendor_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the seven required fields to their positions in each file's header and report any that are missing."""
    tables = Tables(spark, data_dir)
    return vendor_csv.file_layouts(tables["import_files"], tables["import_lines"]).drop(
        "zone", "lanes"
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's UTC timestamp, trading date and Chicago minute of day, or an error ``status``."""
    parsed_df = _parsed_rows(Tables(spark, data_dir))
    return parsed_df.selectExpr(
        "file_id",
        "line_no",
        "time_status AS status",
        TIMESTAMP_COL,
        DATE_COL,
        MINUTE_COL,
    )


def validate_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return each record's typed values or its first reject reason.

    Rows are written to the ``verdict=accepted`` and ``verdict=rejected`` partitions of ``output_dir``, which must not
    already exist.
    """
    parsed_df = _parsed_rows(Tables(spark, data_dir)).select(
        "file_id", "line_no", "reject_reason", *VALUE_COLUMNS
    )
    checked_df = parsed_df.withColumn(
        "verdict", when(isnull("reject_reason"), "accepted").otherwise("rejected")
    )
    output_dir = output_dir or f"{ScratchDirectory(spark).folder}/rows"
    checked_df.write.partitionBy("verdict").parquet(output_dir)
    return spark.read.schema(checked_df.schema).parquet(output_dir).drop("verdict")


def reject_sample(
    spark: SparkSession, data_dir: str, *, sample_size: int = 10
) -> DataFrame:
    """Return each file's first ``sample_size`` rejected rows and a count of the rest, for reporting to the vendor."""
    return vendor_csv.first_rejects(_parsed_rows(Tables(spark, data_dir)), sample_size)


def cadence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file contains 1-minute bars, based on the upper median delta between its timestamps."""
    tables = Tables(spark, data_dir)
    return vendor_csv.cadences(tables["import_files"], _parsed_rows(tables))


def import_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file in a dry run: read, rejected and duplicate row counts, and affected timestamps and dates."""
    tables = Tables(spark, data_dir)
    return vendor_csv.file_profiles(tables["import_files"], _parsed_rows(tables))


def repeat_source_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate files whose content hash matches a successful import or an earlier delivery."""
    tables = Tables(spark, data_dir)
    return repeated_sources(
        content_hashes(tables["import_files"], tables["import_lines"]),
        tables["imports"],
    )


def _parsed_rows(tables: Tables) -> DataFrame:
    layouts = keep(
        vendor_csv.file_layouts(tables["import_files"], tables["import_lines"])
    )
    return vendor_csv.parsed_rows(
        tables.spread("import_lines", "file_id", "line_no"), layouts
    )
