"""Write to the instrument registry and the audit table. Both are append-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from barloom.schemas import RUN_BOUND_COLUMNS, RUN_COUNT_COLUMNS
from barloom.sources.store import Store


def register_symbols(store: Store, symbols: DataFrame) -> None:
    """Create an instrument for each unregistered ``symbol``. Existing ids never change."""


def close_runs(
    store: Store,
    outcomes: DataFrame,
    finished_at_utc: int,
    extra_columns: Sequence[str] = (),
) -> None:
    """Append the final revision of each run in ``outcomes``, skipping runs already closed with the same outcome.

    ``outcomes`` is read twice, so it should be cheap to compute. ``extra_columns`` lists additional audit columns to
    set from it.
    """
    outcome_columns = [
        "status",
        "error_summary",
        *RUN_COUNT_COLUMNS,
        *RUN_BOUND_COLUMNS,
        *extra_columns,
    ]
    outcomes = outcomes.select("import_id", struct(*outcome_columns).alias("outcome"))
    runs = store.imports.exact(among=outcomes).join(outcomes, "import_id")
    store.imports.append(
        runs.where(
            isnull("finished_at_utc") | (struct(*outcome_columns) != col("outcome"))
        ).withColumns(
            {
                "finished_at_utc": lit(finished_at_utc),
                "revision": coalesce("revision", lit(0)) + 1,
                **{name: col("outcome")[name] for name in outcome_columns},
            }
        )
    )
