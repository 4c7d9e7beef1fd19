"""Base class and file sources for streaming jobs.

Lines can arrive months late and must still be counted, so no watermark could safely evict them from
a state store. Jobs instead keep their state in Parquet tables partitioned by invoice month. Each step
either writes a numbered batch once or recomputes partitions from such batches, so processing is
idempotent when Spark replays a batch after a restart.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.schema import FEED_SCHEMA
from tillroll.sources.text_files import scan_text
from tillroll.workspace import intermediates

# Streaming batch IDs start at 0, and the historical load must sort before them.
HISTORY_BATCH = -1


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in ``folder`` from a stream."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def load_history(self, raw_df: DataFrame) -> None:
        """Load raw lines that predate the stream. Call before the first start; repeated calls are safe."""
        self.process(raw_df, HISTORY_BATCH)

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        Runs at ``trigger_interval`` (e.g. '5 minutes') if given, otherwise processes all available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            with intermediates(self.spark):
                self.process(batch_df, batch)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def feed_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from Parquet files arriving in ``folder``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(FEED_SCHEMA)
        .parquet(folder)
    )


def export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from CSV exports arriving in ``folder``. Files must be placed there atomically."""
    return scan_text(_create_stream_reader(spark, files_per_batch), folder)
