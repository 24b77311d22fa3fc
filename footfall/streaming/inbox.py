"""A streaming file source directory and the checkpoint location of the query that reads it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BYTES_PER_CORE = 256 << 20


@dataclass(frozen=True)
class Inbox:
    """A file source whose query processes available data and stops, or keeps polling if ``interval`` is set.

    Spark replays the uncommitted micro-batch after a failure, so every handler in this package is
    idempotent. No watermark is set, because late data is always accepted.
    """

    spark: SparkSession
    path: str
    progress_path: str
    interval: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, schema: str) -> DataFrame:
        """Read the stream with an explicit schema. By default, the micro-batch size limit scales with the cluster."""
        reader = self.spark.readStream.format(self.format).schema(schema)
        if not any(name.lower().endswith("pertrigger") for name in self.options):
            reader = reader.option(
                "maxBytesPerTrigger",
                BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            )
        return reader.options(**self.options).load(self.path)

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``process_batch``, resuming from the checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(batch_df)
            )
            .outputMode(output_mode)
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
            .start()
        )
