"""Data completeness checks shared by all analyses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    raise_error,
    try_divide,
    when,
)

from barloom.functions.columns import any_of, first_true_name
from barloom.specs import IntradayWindow

TOO_MANY_MISSING = "MISSING_EXCEEDS_TOLERANCE"
NO_DATA = "NO_DATA"


@dataclass(frozen=True)
class Coverage:
    """A window's observed and expected bar counts, and the maximum fraction of bars that may be missing."""

    observed: Column
    expected: Column
    tolerance: Column

    @classmethod
    def of(cls, prefix: str, window: IntradayWindow, tolerance: float) -> Coverage:
        """Build the coverage of a fixed window from its ``<prefix>_bar_count`` column."""
        if not 0 <= tolerance <= 1:
            raise ValueError(f"a tolerance is a share from 0 to 1, not {tolerance}")
        return cls(
            col(f"{prefix}_bar_count"),
            lit(window.minutes).cast("bigint"),
            lit(float(tolerance)),
        )

    @property
    def missing(self) -> Column:
        has_negative_count = least(self.observed, self.expected) < 0
        missing_count = greatest(self.expected - self.observed, lit(0))
        return when(
            has_negative_count, raise_error("bar counts cannot be negative")
        ).otherwise(missing_count)

    @property
    def missing_ratio(self) -> Column:
        """The ratio of missing to expected bars.

        Avoids ``1 - observed / expected``, where floating-point rounding would fail some exact tolerance boundaries.
        """
        return coalesce(try_divide(self.missing, self.expected), lit(0.0))

    @property
    def is_complete(self) -> Column:
        return self.missing_ratio <= self.tolerance


def exclusion_reason(*coverages: Coverage) -> Column:
    """Return the exclusion reason for a day that requires all the given windows, or null if the day is usable.

    An empty window passes a tolerance of 1, but is still excluded because it has no prices to compare.
    """
    return first_true_name(
        {
            TOO_MANY_MISSING: any_of(~coverage.is_complete for coverage in coverages),
            NO_DATA: any_of(coverage.observed == 0 for coverage in coverages),
        }
    )


def exclusion_count_aggregates() -> list[Column]:
    """Return aggregates that count excluded rows by reason."""
    reason = col("exclusion_reason")
    return [
        count_if(reason == TOO_MANY_MISSING).alias("excluded_missing"),
        count_if(reason == NO_DATA).alias("excluded_no_data"),
    ]


def primary_exclusion_reason() -> Column:
    """Return an aggregate for a group's exclusion reason. Missing bars take precedence over empty windows."""
    reason = col("exclusion_reason")
    return first_true_name(
        {name: bool_or(reason == name) for name in (TOO_MANY_MISSING, NO_DATA)}
    )
