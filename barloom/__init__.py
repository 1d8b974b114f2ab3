"""Import, store and analyse intraday market bars on Apache Spark."""

import sys

from pyspark import cloudpickle

from barloom.specs import (
    FIRST_HOUR,
    FULL_DAY,
    ON,
    RTH,
    BreakStudy,
    Direction,
    GapStudy,
    IntradayWindow,
    MergePolicy,
    MissingPolicy,
    OrderRule,
    Scope,
)

__all__ = [
    "FIRST_HOUR",
    "FULL_DAY",
    "ON",
    "RTH",
    "BreakStudy",
    "Direction",
    "GapStudy",
    "IntradayWindow",
    "MergePolicy",
    "MissingPolicy",
    "OrderRule",
    "Scope",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
