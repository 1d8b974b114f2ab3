"""Helpers for aliasing columns, combining conditions and exploding structs into rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, isnull, lit, split, struct, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(names: Iterable[str]) -> Column:
    return any_of(isnull(name) for name in names)


def first_true_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    (name, condition), *remaining = conditions.items()
    label = when(condition, name)
    for name, condition in remaining:
        label = label.when(condition, name)
    return label


def int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal, passed to Spark as a single string because it may be large."""
    return split(lit(" ".join(map(str, values))), " ").cast("array<int>")


def alias_columns(columns: Mapping[str, Column], prefix: str = "") -> list[Column]:
    return [column.alias(prefix + name) for name, column in columns.items()]


def build_struct(**fields: Any) -> Column:
    """Build a struct from named columns and literal values."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with the struct fields as columns."""
    return inline(array(*structs))
