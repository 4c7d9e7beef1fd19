"""Read CSV exports from a folder and restore them from a line-level archive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat_ws,
    count,
    lit,
    min_by,
    regexp_extract,
    replace,
    sha2,
    substring_index,
    url_decode,
)

from tillroll.functions.parsing import text_or_null
from tillroll.operators.exports import ParsedExports, parse_exports
from tillroll.schema import EXPORT_HEADERS, require_columns
from tillroll.sources.csv_files import read_text_table
from tillroll.sources.text_files import number_lines, scan_text
from tillroll.workspace import Store, materialise

LINES_PER_PART = 250_000

# Maps the paths in a DataFrame's file_name column to the names used in reports.
FileNamer = Callable[[DataFrame], DataFrame]


def with_base_names(frame: DataFrame) -> DataFrame:
    """Replace each path in file_name with its URL-decoded base name."""
    encoded_name = replace(substring_index("file_name", "/", -1), lit("+"), lit("%2B"))
    return frame.withColumn("file_name", url_decode(encoded_name))


def parse_text(
    text_df: DataFrame,
    file_namer: FileNamer = with_base_names,
    store: Store = materialise,
) -> ParsedExports:
    """Parse the output of ``scan_text`` using each file's own header."""
    return ParsedExports(
        *map(file_namer, parse_exports(number_lines(text_df, store), store))
    )


def read_transactions(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_namer: FileNamer = with_base_names,
) -> ParsedExports:
    """Read UTF-8 CSV exports with a header and one record per line, quarantining invalid files and records."""
    return parse_text(scan_text(spark.read, paths), file_namer)


def read_multiline_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed exports that share a column order and may have line breaks in quoted fields."""
    raw_df = read_text_table(spark, path)
    require_columns(raw_df, EXPORT_HEADERS.values())
    return raw_df.select(
        *(text_or_null(header).alias(name) for name, header in EXPORT_HEADERS.items())
    )


@dataclass(frozen=True)
class RestoredExports:
    """An output folder of ``restore_exports``, or a glob pattern matching several.

    Each export is stored under a hash of its name, so the path is valid on any file system.
    An index maps the hashes back to the original names.
    """

    spark: SparkSession
    folder: str

    @property
    def files(self) -> str:
        """The folder containing the CSV files."""
        return f"{self.folder}/files"

    def index(self) -> DataFrame:
        """Return one row per export, with its file_name, name_hash and first and last line_no."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def with_names(self, frame: DataFrame) -> DataFrame:
        """Replace each part file path in file_name with the original export name."""
        name_hash = regexp_extract("file_name", r"/part=[0-9]+-([0-9a-f]+)/[^/]*$", 1)
        hashed = frame.withColumn("name_hash", name_hash).drop("file_name")
        return hashed.join(
            self.index().select("name_hash", "file_name").distinct(), "name_hash"
        ).select(*frame.columns)


def restore_exports(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> RestoredExports:
    """Restore an archive of (file_name, line_no, line_text) rows as CSV files in a new ``folder``.

    Large exports are split into part files that each repeat the header, so the write is spread across tasks.
    """
    restored = RestoredExports(lines.sparkSession, folder)
    lines.groupBy("file_name").agg(
        sha2("file_name", 256).alias("name_hash"),
        F.min("line_no").alias("first"),
        F.max("line_no").alias("last"),
        min_by("line_text", "line_no").alias("header"),
        ceil(count("*") / lines_per_part).alias("parts"),
    ).write.parquet(f"{folder}/index")
    index_df = restored.index()
    headers = index_df.selectExpr(
        "name_hash",
        "explode(sequence(1, parts)) AS part",
        "first AS line_no",
        "header AS line_text",
    )
    body = lines.join(index_df, "file_name").filter("line_no > first")
    (
        body.selectExpr(
            "name_hash",
            "ceil((line_no - first) / (last - first) * parts) AS part",
            "line_no",
            "line_text",
        )
        .unionByName(headers)
        .select(
            concat_ws("-", "part", "name_hash").alias("part"), "line_no", "line_text"
        )
        .repartition("part")
        .sortWithinPartitions("part", "line_no")
        .drop("line_no")
        .write.partitionBy("part")
        .text(restored.files)
    )
    return restored
