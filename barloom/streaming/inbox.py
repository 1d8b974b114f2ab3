"""Import vendor files as they arrive in an inbox directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barloom.jobs.importing import Importer
from barloom.streaming.feed import for_each_batch


def watch_inbox(
    importer: Importer,
    read_deliveries: Callable[[], DataFrame],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that imports each delivery once, as soon as both its record and its file exist.

    Files must appear atomically. Each micro-batch calls ``read_deliveries`` and imports the pending deliveries whose
    files are in the importer's inbox; the audit log tracks completed ones. The stream only triggers polling. Spark's
    file source is unsuitable: it skips empty and hidden files, and emits every other file only once, whether or not
    its delivery record has arrived.
    """
    trigger_df = (
        importer.store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return for_each_batch(
        trigger_df,
        lambda *_: importer.run(read_deliveries()),
        checkpoint_dir,
        trigger_interval,
    )
