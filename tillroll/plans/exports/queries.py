"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.exports import validate_exports
from tillroll.plans.inputs import Inputs
from tillroll.schema import SALES_SCHEMA
from tillroll.sources import export_files
from tillroll.sources.tables import output_folder, save_output
from tillroll.workspace import run_concurrently, intermediate_dir


def restored_exports(spark: SparkSession, sf_dir: str) -> export_files.RestoredExports:
    """Restore the archived exports as CSV files in a scratch directory."""
    return export_files.restore_exports(
        Inputs(spark, sf_dir).export_lines, intermediate_dir(spark, "exports")
    )


def read_transactions(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all valid exports, mapping columns by header name, and write rejected_files and malformed_records."""
    restored = restored_exports(spark, sf_dir)
    exports = export_files.read_transactions(spark, restored.files, restored.with_names)
    folder = output_folder(spark, output_dir)
    run_concurrently(
        spark,
        lambda: save_output(exports.rejected_files, folder, "rejected_files"),
        lambda: save_output(exports.malformed_records, folder, "malformed_records"),
    )
    return exports.transactions


def validate_export_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each export's header, and count its empty, malformed, valid and short records."""
    return validate_exports(Inputs(spark, sf_dir).export_lines)
