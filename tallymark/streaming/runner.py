"""Helpers for starting streaming queries that resume from their checkpoints."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymark.sources.lake import Lake


def start_stream(
    writer: DataStreamWriter, lake: Lake, table: str, every: str | None
) -> StreamingQuery:
    """Start the streaming query that writes to ``table``, with its checkpoint in the same lake.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without one, the query processes
    all available data and stops (``availableNow``), which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=lake.path(f"checkpoints/{table}")
    )


def batch_label(batch_id: int) -> str:
    """Return the storage label for a micro-batch. Spark reuses the batch ID on replay."""
    return f"micro-batch-{batch_id}"
