"""Merge order batches that land as files into the committed clean order table.

New Parquet files in a landing folder are read as a stream with the order
table's declared schema. Each micro-batch is cleaned (bad rows left out, one
row per order) and merged into the table by ``order_id`` with
:func:`tallyframe.plans.ticketing.queries.merge_orders`, which writes the batch
as a partition of its own; :func:`~tallyframe.plans.ticketing.queries.merged_orders`
reads the table.

Restart safety: the stream's checkpoint records which files each batch took.
If the process stops after a merge but before the checkpoint recorded the
batch, the batch is replayed on restart and replaces its own partition, so no
order is lost or doubled. A table belongs to one checkpoint, which numbers its
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.plans.ticketing.queries import clean_orders, merge_orders
from tallyframe.sources.tables import SCHEMAS


def start_order_feed(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_batch: int | None = None) -> StreamingQuery:
    """Start merging files from ``landing_dir`` into the table at ``table_path``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling for new files. ``checkpoint_dir`` must be on
    storage shared by the cluster and be kept between runs.
    """
    reader = spark.readStream.schema(SCHEMAS["ticket_purchases"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.parquet(landing_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders(table_path, clean_orders(batch), batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
