"""Parameter objects for jobs and analyses. Each is validated on construction, before any data is read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

EXCHANGE_ZONE = "America/Chicago"
DAY_MINUTES = 1440
PERIOD_MINUTES = 30
BAR_SECONDS = 60


class MergePolicy(StrEnum):
    """How a merge handles a bar whose key already exists in the store."""

    SKIP = "skip"
    OVERWRITE = "overwrite"


class Direction(StrEnum):
    """Which breakout directions count as a breach of a range."""

    UP = "up"
    DOWN = "down"
    EITHER = "either"
    BOTH = "both"


class OrderRule(StrEnum):
    """Ordering constraint on window Y relative to window X.

    ``Y_ENDS_BEFORE_X_START`` uses wall-clock order, where a window that wraps midnight starts the previous evening.
    ``Y_EARLIER_IN_TRADING_DAY`` uses trading-day order, where 18:00 comes before 09:00.
    """

    ANY = "ANY"
    Y_ENDS_BEFORE_X_START = "Y_ENDS_BEFORE_X_START"
    Y_EARLIER_IN_TRADING_DAY = "Y_EARLIER_IN_TRADING_DAY"


@dataclass(frozen=True)
class IntradayWindow:
    """An inclusive range of minutes of day in Chicago time. Wraps past midnight if ``start > end``."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if any(bound not in range(DAY_MINUTES) for bound in (self.start, self.end)):
            raise ValueError(f"window bounds are minutes of day, 0 to 1439: {self}")

    @property
    def minutes(self) -> int:
        return self.offset(self.end) + 1

    @property
    def wraps(self) -> bool:
        return self.start > self.end

    @property
    def periods(self) -> int:
        """The number of complete 30-minute periods in the window."""
        return self.minutes // PERIOD_MINUTES

    @property
    def fits_half_hours(self) -> bool:
        """Whether the window aligns with 30-minute bar boundaries."""
        return self.start % PERIOD_MINUTES == 0 and self.minutes % PERIOD_MINUTES == 0

    def offset(self, minute: int) -> int:
        """Return the minutes from the window's start to the given minute of day, wrapping past midnight."""
        return (minute - self.start) % DAY_MINUTES

    def overlaps(self, other: IntradayWindow) -> bool:
        return (
            self.offset(other.start) < self.minutes
            or other.offset(self.start) < other.minutes
        )


# A trading day opens at 17:00 with the overnight session. Regular trading hours run from 08:30 to 15:59.
TRADING_DAY = IntradayWindow(1020, 1019)
ON = IntradayWindow(1020, 509)
RTH = IntradayWindow(510, 959)
FULL_DAY = IntradayWindow(1020, 959)
FIRST_HOUR = IntradayWindow(510, 569)
SESSIONS = {"ON": ON, "RTH": RTH}


@dataclass(frozen=True)
class MissingPolicy:
    """The fraction of missing bars allowed in the target window (X) and reference window (Y). Defaults to zero."""

    x_tolerance: float = 0.0
    y_tolerance: float = 0.0

    def __post_init__(self) -> None:
        if not all(0 <= tolerance <= 1 for tolerance in self.by_role.values()):
            raise ValueError(f"tolerances are shares from 0 to 1: {self}")

    @property
    def by_role(self) -> dict[str, float]:
        return {"X": float(self.x_tolerance), "Y": float(self.y_tolerance)}


STRICT = MissingPolicy()
TOLERANT = MissingPolicy(0.1, 0.2)


@dataclass(frozen=True)
class Scope:
    """The symbols and the inclusive range of trading dates (YYYYMMDD) to analyse. ``None`` means no restriction."""

    symbols: Sequence[str] | None = None
    start_date: int | None = None
    end_date: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.symbols, str):
            raise ValueError("symbols is a list of symbols, not one text")
        if (
            None not in (self.start_date, self.end_date)
            and self.start_date > self.end_date
        ):
            raise ValueError(
                f"the date range is reversed: {self.start_date} to {self.end_date}"
            )


FULL_SCOPE = Scope()


@dataclass(frozen=True)
class BreakStudy:
    """Parameters for testing whether window ``x`` breaks the high or low of window ``y`` on the same trading date."""

    x: IntradayWindow = RTH
    y: IntradayWindow = ON
    policy: MissingPolicy = TOLERANT
    direction: Direction | str = Direction.EITHER
    min_break_size: float | None = None
    order_rule: OrderRule | str = OrderRule.Y_ENDS_BEFORE_X_START

    def __post_init__(self) -> None:
        Direction(self.direction)
        if (
            OrderRule(self.order_rule) is not OrderRule.ANY
            and not self._y_comes_first()
        ):
            reason = "overlap" if self.x.overlaps(self.y) else "are in the wrong order"
            raise ValueError(
                f"Y must end before X starts, but Y {self.y} and X {self.x} {reason}"
            )

    @property
    def windows(self) -> dict[str, IntradayWindow]:
        return {"x": self.x, "y": self.y}

    def _y_comes_first(self) -> bool:
        x, y = self.x, self.y
        if self.order_rule == OrderRule.Y_ENDS_BEFORE_X_START:
            return y.end < x.start <= x.end and not x.overlaps(y)
        day_offset = TRADING_DAY.offset
        return (
            day_offset(y.start)
            <= day_offset(y.end)
            < day_offset(x.start)
            <= day_offset(x.end)
        )


@dataclass(frozen=True)
class GapStudy:
    """Parameters for measuring the gap between a day's open and the previous day's close, and whether it fills.

    The policy's Y tolerance applies to the previous day's ``close_window``, and X to the current day's windows.
    """

    close_window: IntradayWindow = RTH
    open_window: IntradayWindow = RTH
    fill_window: IntradayWindow = RTH
    early_fill_window: IntradayWindow = FIRST_HOUR
    policy: MissingPolicy = MissingPolicy(0.1, 0.1)

    @property
    def windows(self) -> dict[str, IntradayWindow]:
        return {
            "closing": self.close_window,
            "opening": self.open_window,
            "fill": self.fill_window,
            "early": self.early_fill_window,
        }


OVERNIGHT_BREAK = BreakStudy()
OPENING_GAP = GapStudy()
