"""Streaming ingestion of responses into a warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.streaming.sink import for_each_batch
from tallyhouse.warehouse.load import load
from tallyhouse.warehouse.store import Warehouse


def start(
    responses: DataFrame,
    catalog: DataFrame,
    warehouse_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that loads each fetch as one batch, and any late-arriving responses as an additional batch.

    An invalid fetch is recorded as failed without stopping the stream. Response IDs are committed with
    the warehouse tables, so replaying a fetch does not create a duplicate batch.
    """

    def load_micro_batch(batch_df: DataFrame) -> None:
        warehouse = Warehouse.open(batch_df.sparkSession, warehouse_dir)
        load(warehouse, warehouse.receive(batch_df), catalog)

    return for_each_batch(responses, warehouse_dir, load_micro_batch, interval)
