from __future__ import annotations

import math
from itertools import product

import pytest

from barloom import (
    FIRST_HOUR,
    FULL_DAY,
    ON,
    RTH,
    BreakStudy,
    IntradayWindow,
    MissingPolicy,
    OrderRule,
    Scope,
)


def get_window_minutes(window: IntradayWindow) -> set[int]:
    return {(window.start + offset) % 1440 for offset in range(window.minutes)}


@pytest.mark.parametrize(
    ("window", "minutes", "wraps"),
    [
        (FIRST_HOUR, 60, False),
        (ON, 930, True),
        (FULL_DAY, 1380, True),
        (IntradayWindow(7, 7), 1, False),
        (IntradayWindow(1, 0), 1440, True),
    ],
)
def test_window_bounds_are_inclusive(window, minutes, wraps):
    assert (window.minutes, window.wraps) == (minutes, wraps)


@pytest.mark.parametrize("bounds", [(-1, 10), (10, 1440), (None, 10), (0.5, 10)])
def test_bounds_must_be_minutes_of_day(bounds):
    with pytest.raises(ValueError, match="0 to 1439"):
        IntradayWindow(*bounds)


def test_windows_overlap_only_when_they_share_a_minute():
    windows = [
        IntradayWindow(*bounds)
        for bounds in product((0, 509, 510, 1020, 1439), repeat=2)
    ]
    for left, right in product(windows, repeat=2):
        assert left.overlaps(right) == bool(
            get_window_minutes(left) & get_window_minutes(right)
        )


@pytest.mark.parametrize(
    ("y", "x", "problem"),
    [
        ((540, 600), (580, 650), "overlap"),
        ((600, 700), (510, 599), "wrong order"),
        ((1080, 1140), (510, 959), "wrong order"),
    ],
)
def test_y_must_end_before_x_starts(y, x, problem):
    with pytest.raises(ValueError, match=problem):
        BreakStudy(IntradayWindow(*x), IntradayWindow(*y))
    BreakStudy(IntradayWindow(*x), IntradayWindow(*y), order_rule="ANY")


def test_evening_window_comes_first_in_trading_day_order():
    evening = IntradayWindow(1080, 1140)
    rule = OrderRule.Y_EARLIER_IN_TRADING_DAY
    BreakStudy(x=RTH, y=evening, order_rule=rule)
    for x, y in ((evening, RTH), (IntradayWindow(930, 1049), FIRST_HOUR)):
        with pytest.raises(ValueError, match="wrong order"):
            BreakStudy(x=x, y=y, order_rule=rule)


@pytest.mark.parametrize("tolerance", [-0.01, 1.01, math.nan])
def test_tolerances_must_be_between_zero_and_one(tolerance):
    for args in ((tolerance, 0), (0, tolerance)):
        with pytest.raises(ValueError, match="0 to 1"):
            MissingPolicy(*args)


@pytest.mark.parametrize(
    "make",
    [
        lambda: BreakStudy(direction="UP"),
        lambda: BreakStudy(order_rule="any"),
        lambda: Scope("ES"),
        lambda: Scope(None, 2, 1),
    ],
)
def test_invalid_study_and_scope_arguments_are_rejected(make):
    with pytest.raises(ValueError):
        make()
