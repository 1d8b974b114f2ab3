"""Tests for running Spark actions concurrently."""

from __future__ import annotations

import threading
import time

import pytest

from barloom.sources.actions import run_concurrently


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def read_property(name):
        barrier.wait()
        return name, sc.getLocalProperty("desk")

    sc.setLocalProperty("desk", "futures")
    try:
        assert run_concurrently(
            spark, lambda: read_property("a"), lambda: read_property("b")
        ) == [("a", "futures"), ("b", "futures")]
    finally:
        sc.setLocalProperty("desk", None)


def test_error_is_raised_after_other_actions_finish(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
