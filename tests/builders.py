"""Builders for small synthetic bars, files and tables used in tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources.tables import SCHEMAS

CHICAGO = ZoneInfo("America/Chicago")
HEADER = "datetime,open,high,low,last,volume,# of Trades"

Rows = Iterable[Mapping | Sequence]


def chicago(text: str) -> int:
    """Convert a Chicago wall-clock time to epoch seconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=CHICAGO).timestamp())


def calendar_fields(timestamp: int) -> tuple[int, int]:
    """Return the trading date and Chicago minute of day for an epoch timestamp."""
    local_time = datetime.fromtimestamp(timestamp, CHICAGO).replace(tzinfo=None)
    return (
        int(f"{local_time + timedelta(hours=7):%Y%m%d}"),
        local_time.hour * 60 + local_time.minute,
    )


def make_bar(start: int | str, price: float = 100.0, **overrides: object) -> dict:
    """Build a flat bar for instrument 1 with calendar fields derived from ``start``, then apply ``overrides``."""
    timestamp = chicago(start) if isinstance(start, str) else start
    date, minute = calendar_fields(timestamp)
    key_fields = {
        "instrument_id": 1,
        "ts_start_utc": timestamp,
        "trading_date_ct_int": date,
        "ct_minute_of_day": minute,
    }
    return (
        key_fields
        | dict.fromkeys(("open", "high", "low", "close"), price)
        | {"volume": 10, "trades_count": 2}
        | overrides
    )


def make_minute_bars(
    start: int | str, count: int, price: float = 100.0, **overrides: object
) -> list[dict]:
    start_timestamp = chicago(start) if isinstance(start, str) else start
    return [
        make_bar(start_timestamp + 60 * i, price, **overrides) for i in range(count)
    ]


def staged(bars: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [
        {"stage_id": stage_id, "staged_at_utc": 1_750_000_000 + stage_id} | row
        for stage_id, row in enumerate(bars, first_id)
    ]


def instrument(instrument_id: int, symbol: str | None = None) -> tuple:
    return instrument_id, symbol or f"SYM{instrument_id}", None, "America/Chicago"


def run(import_id: int, **overrides: object) -> dict:
    """Build an unfinished import run record for instrument 1."""
    counts = {
        f"row_count_{kind}": 0 for kind in ("read", "inserted", "updated", "rejected")
    }
    source = {
        "source_name": "bars.csv",
        "input_timezone": "America/Chicago",
        "bar_interval_seconds": 60,
    }
    state = {
        "merge_policy": "skip",
        "started_at_utc": 1_700_000_000,
        "status": "failed",
    }
    return (
        {"import_id": import_id, "instrument_id": 1}
        | counts
        | source
        | state
        | overrides
    )


def make_csv_lines(
    start: str, count: int, price: float = 100.0, step_minutes: int = 1
) -> list[str]:
    """Build CSV lines matching ``HEADER``, with the price rising by one point per line."""
    times = (
        datetime.fromisoformat(start) + timedelta(minutes=i * step_minutes)
        for i in range(count)
    )
    return [
        f"{time:%Y-%m-%d %H:%M},{price + n},{price + n + 1},{price + n - 1},{price + n + 0.5},1,1"
        for n, time in enumerate(times)
    ]


def numbered_lines(files: Mapping[int, Sequence[str]]) -> list[tuple]:
    return [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, table_or_ddl: str, rows: Rows) -> DataFrame:
    """Create a DataFrame with a named table's schema or a DDL schema. Columns missing from a mapping are null."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write Parquet tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS.keys() - {"bars_30m"}:
        pq.write_table(
            make_arrow_table(tables.get(name, []), SCHEMAS[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
