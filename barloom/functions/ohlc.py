"""OHLC aggregates for resampling bars to a longer interval."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from barloom.schemas import TIMESTAMP_COL


def ohlc_aggregates(
    filter_col: str | None = None, first: str = TIMESTAMP_COL, last: str = TIMESTAMP_COL
) -> dict[str, Column]:
    """Return OHLC, volume and trade count aggregates over rows where ``filter_col`` is true (null if none match).

    ``first`` and ``last`` name the ordering columns for the open and the close. All aggregation buffers are
    fixed-width, so Spark can use a partial hash aggregate before the shuffle.
    """
    aggregates = {
        "open": f"min_by(open, {first})",
        "high": "max(high)",
        "low": "min(low)",
        "close": f"max_by(close, {last})",
        "volume": "sum(volume)",
        "trades_count": "sum(trades_count)",
    }
    return {
        name: filtered_aggregate(aggregate, filter_col)
        for name, aggregate in aggregates.items()
    }


def filtered_aggregate(aggregate: str, filter_col: str | None) -> Column:
    """Restrict an aggregate to rows where ``filter_col`` is true. The FILTER clause is only available in SQL."""
    return expr(f"{aggregate} FILTER (WHERE {filter_col})" if filter_col else aggregate)
