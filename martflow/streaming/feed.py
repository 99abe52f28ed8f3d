"""Write a stream to a table using ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamingTable:
    """A streaming DataFrame and the target table it maintains at ``location``.

    Spark replays a micro-batch if the query stopped before committing it, so ``write_batch`` must
    either skip batches it has already written or write idempotently. The streaming checkpoint
    (offsets and state) is stored inside the table directory because the checkpoint and the table
    are only valid together.
    """

    stream: DataFrame
    location: str
    write_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval``, or ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/_stream")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table's contents."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
