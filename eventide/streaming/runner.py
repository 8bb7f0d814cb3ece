"""Starting streaming queries either continuously or over what is available."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CHECKPOINT_INTERVAL = "5 seconds"


def start(writer: DataStreamWriter, checkpoint: str, continuous: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder.

    Continuous runs commit a consistent checkpoint every 5 seconds (one per
    micro-batch); bounded runs process everything available and stop.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        writer = writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input, then stop; errors are raised."""
    query = start(writer, checkpoint, continuous=False)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
