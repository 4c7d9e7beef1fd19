"""Read text files as numbered lines, in parallel across input splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from tillroll.workspace import Store, materialise


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str]
) -> DataFrame:
    """Read all files under ``paths`` as lines, each tagged with its file path and split offset."""
    text_df = reader.schema("line_text string").text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "line_text",
    )


def number_lines(text_df: DataFrame, store: Store = materialise) -> DataFrame:
    """Assign a per-file line_no to the output of ``scan_text`` without shuffling the lines.

    Each task reads its split in order, so only an offset for the lines in the file's earlier splits is needed.
    """
    lines = store(
        text_df.withColumn("sequence", monotonically_increasing_id()), "file_lines"
    )
    splits = lines.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("sequence").alias("last")
    )
    end_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = store(
        splits.select("file_name", "split", (end_line_no - col("last")).alias("shift")),
        "file_splits",
    )
    lines_with_offsets = lines.join(offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "sequence + shift AS line_no", "line_text"
    )
