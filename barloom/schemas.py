"""Keys and explicit schemas for all tables. Types are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()

INSTRUMENT_COL = "instrument_id"
TIMESTAMP_COL = "ts_start_utc"
DATE_COL = "trading_date_ct_int"
MINUTE_COL = "ct_minute_of_day"

BAR_KEY = [INSTRUMENT_COL, TIMESTAMP_COL]
DAY_KEY = [INSTRUMENT_COL, DATE_COL]

PRICE_COLUMNS = ["open", "high", "low", "close"]
COUNT_COLUMNS = ["volume", "trades_count"]
VALUE_COLUMNS = PRICE_COLUMNS + COUNT_COLUMNS


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_VALUE_FIELDS = dict.fromkeys(PRICE_COLUMNS, DOUBLE) | dict.fromkeys(
    COUNT_COLUMNS, BIGINT
)
_DAY_FIELDS = {INSTRUMENT_COL: BIGINT, DATE_COL: INT}
_BAR_FIELDS = {
    INSTRUMENT_COL: BIGINT,
    TIMESTAMP_COL: BIGINT,
    DATE_COL: INT,
    MINUTE_COL: INT,
    **_VALUE_FIELDS,
    "source_import_id": BIGINT,
}
_BUCKET_FIELDS = {
    INSTRUMENT_COL: BIGINT,
    "bucket_start_utc": BIGINT,
    DATE_COL: INT,
    "bucket_ct_minute_of_day": INT,
}

INSTRUMENTS = schema(
    instrument_id=BIGINT, symbol=STRING, description=STRING, tz_exchange=STRING
)
IMPORTS = schema(
    import_id=BIGINT,
    instrument_id=BIGINT,
    source_name=STRING,
    source_hash=STRING,
    input_timezone=STRING,
    bar_interval_seconds=INT,
    merge_policy=STRING,
    started_at_utc=BIGINT,
    finished_at_utc=BIGINT,
    ts_min_utc=BIGINT,
    ts_max_utc=BIGINT,
    row_count_read=INT,
    row_count_inserted=INT,
    row_count_updated=INT,
    row_count_rejected=INT,
    status=STRING,
    error_summary=STRING,
)
RUN_COUNT_COLUMNS = [
    "row_count_read",
    "row_count_rejected",
    "row_count_inserted",
    "row_count_updated",
]
RUN_BOUND_COLUMNS = ["ts_min_utc", "ts_max_utc"]
BARS_1M = schema(**_BAR_FIELDS)
BARS_30M = schema(
    **_BUCKET_FIELDS,
    session=STRING,
    period_index=INT,
    tpo=STRING,
    **_VALUE_FIELDS,
    bar_count_1m=INT,
    is_complete=INT,
    derived_from_import_id=BIGINT,
)

BAR_COLUMNS = BARS_1M.fieldNames()
BAR_PAYLOAD_COLUMNS = [name for name in BAR_COLUMNS if name not in BAR_KEY]

# Input tables: staged bars, pending imports and requests.
STAGED_BARS = schema(stage_id=BIGINT, **_BAR_FIELDS, staged_at_utc=BIGINT)
IMPORT_FILES = schema(
    file_id=BIGINT,
    file_name=STRING,
    symbol=STRING,
    input_timezone=STRING,
    merge_policy=STRING,
    received_at_utc=BIGINT,
)
IMPORT_LINES = schema(file_id=BIGINT, line_no=BIGINT, line_text=STRING)
ANALYSIS_REQUESTS = schema(
    request_id=BIGINT,
    instrument_id=BIGINT,
    start_date=INT,
    end_date=INT,
    x_start=INT,
    x_end=INT,
    y_start=INT,
    y_end=INT,
    order_rule=STRING,
    direction=STRING,
    min_break_size=DOUBLE,
    policy_mode=STRING,
    x_tol=DOUBLE,
    y_tol=DOUBLE,
    rolling_length_days=INT,
)
GAP_REQUESTS = schema(
    gap_request_id=BIGINT,
    instrument_id=BIGINT,
    start_date=INT,
    end_date=INT,
    **{
        f"{window}_{bound}": INT
        for window in ("close", "open", "fill_a", "fill_b")
        for bound in ("start", "end")
    },
    policy_mode=STRING,
    x_tol=DOUBLE,
    y_tol=DOUBLE,
)
CHART_REQUESTS = schema(
    chart_id=BIGINT,
    instrument_id=BIGINT,
    from_utc=BIGINT,
    to_utc=BIGINT,
    trading_date_ct_int=INT,
    session=STRING,
    period_index=INT,
)
WINDOW_SPECS = schema(
    window_id=BIGINT, window_name=STRING, start_minute_ct=INT, end_minute_ct=INT
)
MARKET_CALENDAR = schema(
    trading_date_ct_int=INT, day_kind=STRING, last_minute_ct=INT, note=STRING
)

# Outcomes and rejected records that imports and merges store alongside the audit table.
_OUTCOME_FIELDS = {"status": STRING, "error_summary": STRING} | dict.fromkeys(
    ["import_id", *RUN_COUNT_COLUMNS, *RUN_BOUND_COLUMNS], BIGINT
)
FILE_OUTCOMES = schema(
    file_id=BIGINT, source_hash=STRING, error_code=STRING, **_OUTCOME_FIELDS
)
BATCH_OUTCOMES = schema(rows_digest=BIGINT, **_OUTCOME_FIELDS)
REJECTED_LINES = schema(
    file_id=BIGINT, line_no=BIGINT, reject_reason=STRING, line_text=STRING
)
REJECTED_BARS = schema(
    stage_id=BIGINT, **_BAR_FIELDS, staged_at_utc=BIGINT, reject_reason=STRING
)

# Tables derived from the 1-minute bars or from the feed.
BARS_N_MINUTES = schema(
    interval_minutes=INT,
    **_BUCKET_FIELDS,
    **_VALUE_FIELDS,
    bar_count_1m=INT,
    is_complete=INT,
)
SESSION_METRICS = schema(
    **_DAY_FIELDS,
    session=STRING,
    **_VALUE_FIELDS,
    bar_count=BIGINT,
    is_complete=BOOLEAN,
    refreshed=BOOLEAN,
)
BREAK_ALERTS = schema(
    **_DAY_FIELDS,
    direction=STRING,
    level=DOUBLE,
    on_bar_count=BIGINT,
    breach_ts_utc=BIGINT,
    break_size=DOUBLE,
)
LIVE_GAPS = schema(
    **_DAY_FIELDS,
    prev_trading_date=INT,
    prev_close=DOUBLE,
    gap_size=DOUBLE,
    fill_ts_utc=BIGINT,
)
FEED_HEALTH = schema(
    instrument_id=BIGINT,
    hour_start_utc=BIGINT,
    rows_received=BIGINT,
    invalid_rows=BIGINT,
    late_rows=BIGINT,
    max_delay_seconds=BIGINT,
)
