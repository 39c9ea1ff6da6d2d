"""Keep a stored clean table current from a stream of staged rows.

Each micro-batch is merged into an :class:`~martforge.plans.upsert.UpsertTable` by
the latest-load rule. The merge is idempotent, so a batch replayed after a restart
from the checkpoint leaves the table as it was; arrival order and batch sizes do
not change the final table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martforge.plans.upsert import UpsertTable


def start_feed_upsert(rows: DataFrame, table: UpsertTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once every available row is applied."""
    writer = (rows.writeStream.foreachBatch(lambda batch, _id: table.upsert(batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
