"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates, for a contingency table of any size.

Each cell has its ``tokens`` and, for each margin ``i``, its ``level<i>`` and that level's ``target<i>`` token count.
Its rate is the product of one factor per level, capped at the maximum number of epochs. Each sweep rescales the factors
of every margin in turn to match its targets. Inconsistent margins make the factors diverge, so rates are stored in log
space.
"""

from __future__ import annotations

import math
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, exp, least, lit, when

from barloom.operators.joins import skew_safe_join
from barloom.sources.scratch import ScratchDirectory


@dataclass(frozen=True)
class Raking:
    """Raking solver. Stops once every level is within ``tolerance * budget`` of its target, or after ``max_sweeps``.

    Tables of up to ``collected_cells`` cells are fitted on the driver and larger ones by Spark jobs, with equal results.
    """

    tolerance: float = 1e-9
    max_sweeps: int = 2000
    collected_cells: int = 2**18

    def rates(
        self, cells: DataFrame, num_margins: int, budget: float, max_epochs: float
    ) -> DataFrame:
        """Add ``rate`` to a materialised table of cells whose targets sum to ``budget`` on every margin."""
        solver = (
            self._in_memory
            if cells.count() <= self.collected_cells
            else self._distributed
        )
        return solver(cells, num_margins, self.tolerance * budget, math.log(max_epochs))

    def _in_memory(
        self, cells: DataFrame, num_margins: int, abs_tolerance: float, log_cap: float
    ) -> DataFrame:
        table = cells.toArrow().sort_by(
            [(f"level{i}", "ascending") for i in range(num_margins)]
        )
        codes = [
            table[f"level{i}"].combine_chunks().dictionary_encode().indices.to_numpy()
            for i in range(num_margins)
        ]
        targets = [table[f"target{i}"].to_numpy() for i in range(num_margins)]
        tokens = table["tokens"].to_numpy()
        log_rates = np.where(np.min(targets, axis=0) > 0, 0.0, -np.inf)
        for _ in range(self.max_sweeps):
            max_error = 0.0
            for code, target in zip(codes, targets):
                expected_tokens = np.bincount(
                    code, tokens * np.exp(np.minimum(log_rates, log_cap))
                )[code]
                max_error = np.abs(expected_tokens - target).max(initial=max_error)
                log_rates[expected_tokens > 0] += np.log(
                    target[expected_tokens > 0]
                ) - np.log(expected_tokens[expected_tokens > 0])
            if max_error <= abs_tolerance:
                break
        rates = pa.array(np.exp(np.minimum(log_rates, log_cap)))
        return cells.sparkSession.createDataFrame(table.append_column("rate", rates))

    def _distributed(
        self, cells: DataFrame, num_margins: int, abs_tolerance: float, log_cap: float
    ) -> DataFrame:
        """Aggregate cells by level and join the corrections back. Each step deletes the previous step's scratch tables."""
        has_positive_targets = (
            array_min(array(*(f"target{i}" for i in range(num_margins)))) > 0
        )
        cells = cells.withColumn(
            "log", when(has_positive_targets, 0.0).otherwise(-math.inf)
        )
        previous_scratch = nullcontext()
        rate = exp(least("log", lit(log_cap)))
        for _ in range(self.max_sweeps):
            max_error = 0.0
            for i in range(num_margins):
                scratch = ScratchDirectory(cells.sparkSession)
                level_col = f"level{i}"
                aggregations = F.sum(col("tokens") * rate).alias("drawn"), F.max(
                    f"target{i}"
                ).alias("target")
                with previous_scratch:
                    level_totals = scratch.keep(
                        cells.groupBy(level_col).agg(*aggregations)
                    )
                    corrections = level_totals.selectExpr(
                        level_col, "if(drawn > 0, ln(target) - ln(drawn), 0) AS step"
                    )
                    updated_cells = skew_safe_join(
                        cells, corrections, [level_col]
                    ).withColumn("log", col("log") + col("step"))
                    cells = scratch.keep(updated_cells.drop("step"))
                max_error = max(
                    max_error,
                    level_totals.selectExpr("max(abs(drawn - target))").first()[0],
                )
                previous_scratch = scratch
            if max_error <= abs_tolerance:
                break
        return cells.withColumn("rate", rate).drop("log")
