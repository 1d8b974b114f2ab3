"""Test helpers for running SQL in DuckDB and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barloom.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def diff_results(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch, or return None. Row order is ignored and floats are compared with a tolerance."""
    schemas = [
        [(field.name, str(field.type).removeprefix("large_")) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
            )
        else:
            matches = pc.equal(left, right).fill_null(True).to_numpy()
        matches = matches & (left.is_null().to_numpy() == right.is_null().to_numpy())
        if not matches.all():
            rows = [
                table.slice(int(np.argmin(matches)), 1).to_pylist()[0]
                for table in (actual, expected)
            ]
            return f"{field.name} differs in {np.sum(~matches)} rows, first {rows[0]} instead of {rows[1]}"
    return None


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts. NaNs compare equal."""

    def count_rows(df: DataFrame) -> Counter:
        return Counter(
            tuple(
                "NaN" if isinstance(value, float) and math.isnan(value) else value
                for value in row
            )
            for row in df.collect()
        )

    return count_rows(left) == count_rows(right.select(left.columns))


def run_in_parallel[T, R](func: Callable[[T], R], inputs: Sequence[T]) -> list[R]:
    """Run small Spark jobs concurrently, since each spends most of its time in single-threaded query planning."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        return list(pool.map(func, inputs))


def assert_matches_sql(
    spark: SparkSession,
    plan: Callable[..., DataFrame],
    statement: str,
    folders: Sequence[str],
) -> None:
    diffs = run_in_parallel(
        lambda folder: diff_results(
            plan(spark, folder).toArrow(), run_sql(statement, folder)
        ),
        folders,
    )
    assert not any(diffs), "\n".join(
        f"{folder}: {diff}" for folder, diff in zip(folders, diffs) if diff
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
