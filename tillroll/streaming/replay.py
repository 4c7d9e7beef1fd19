"""Replay recorded deliveries and archived exports as streams to backfill or test a job.

Each replay writes only the data missing from earlier replays into a new subfolder. A job that resumes
from the same folder therefore processes only newly added source data, and nothing twice.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillroll.schema import FEED_SCHEMA
from tillroll.sources import files
from tillroll.sources.export_files import FileNamer, RestoredExports, restore_exports
from tillroll.streaming.runner import export_stream, feed_stream
from tillroll.workspace import intermediates, materialise

ROWS_PER_FILE = 50_000

_REPLAY_GLOB = "replay-*"


def _write_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> None:
    """Write to a staging folder that streams ignore, then rename it to publish all files at once."""
    replay_id = uuid.uuid4().hex[:12]
    write(f"{folder}/landing-{replay_id}")
    files.rename(spark, f"{folder}/landing-{replay_id}", f"{folder}/replay-{replay_id}")


def replay_feed(feed: DataFrame, folder: str, num_batches: int = 3) -> DataFrame:
    """Write new deliveries as Parquet under ``folder`` and stream them in about ``num_batches`` micro-batches."""
    spark = feed.sparkSession
    replay_paths = files.glob_paths(spark, folder, _REPLAY_GLOB)
    with intermediates(spark):
        if replay_paths:
            existing = spark.read.schema(FEED_SCHEMA).parquet(*replay_paths)
            feed = materialise(
                feed.select(*existing.columns).exceptAll(existing), "new_deliveries"
            )
        row_count = feed.count()
        files_per_batch = max(1, math.ceil(row_count / num_batches / ROWS_PER_FILE))
        if row_count or not replay_paths:
            numbered = feed.withColumn("row", monotonically_increasing_id())
            by_arrival = numbered.repartitionByRange(
                num_batches * files_per_batch, "delivery_id", "row"
            ).drop("row")
            _write_atomically(spark, folder, by_arrival.write.parquet)
    return feed_stream(spark, f"{folder}/{_REPLAY_GLOB}", files_per_batch)


def replay_exports(
    lines: DataFrame, folder: str, num_batches: int = 3
) -> tuple[DataFrame, FileNamer]:
    """Restore new exports under ``folder`` and stream them in about ``num_batches`` micro-batches.

    If an export has grown, only its header and appended lines are restored. Returns the stream and
    a function that maps its file paths back to the original export names.
    """
    spark = lines.sparkSession
    restored = RestoredExports(spark, f"{folder}/{_REPLAY_GLOB}")
    has_new_lines = True
    if files.glob_paths(spark, folder, _REPLAY_GLOB):
        existing = (
            restored.index()
            .groupBy("file_name")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        is_new = expr("last IS NULL OR line_no > last")
        joined_df = lines.join(existing.hint("rebalance"), "file_name", "left")
        has_new_lines = not joined_df.filter(is_new).isEmpty()
        changed_files = joined_df.filter(is_new).select("file_name").distinct()
        headers = joined_df.filter("line_no = first").join(changed_files, "file_name")
        lines = joined_df.filter(is_new).unionByName(headers).select(*lines.columns)
    if has_new_lines:
        _write_atomically(spark, folder, lambda path: restore_exports(lines, path))
    num_parts = len(files.glob_paths(spark, folder, f"{_REPLAY_GLOB}/files/part=*"))
    return (
        export_stream(spark, restored.files, math.ceil(num_parts / num_batches)),
        restored.with_names,
    )
