"""End-to-end jobs that write all outputs and report on the results."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import batch, reports
from tillroll.functions.parsing import COMMON_DATE_FORMATS
from tillroll.operators import dimensions, marts
from tillroll.plans.exports.queries import restored_exports
from tillroll.plans.inputs import Inputs
from tillroll.sources import catalog
from tillroll.sources.tables import output_folder
from tillroll.workspace import intermediates


def analyse_export_files(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and analyse the CSV exports into eight CSV outputs; return their row counts and control totals."""
    with intermediates(spark):
        restored = restored_exports(spark, sf_dir)
        return batch.analyse_exports(
            spark, restored.files, output_folder(spark, output_dir), restored.with_names
        )


def build_marts(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the nine typed tables; return their row counts and control totals."""
    return batch.publish_marts(
        Inputs(spark, sf_dir).raw, catalog.open_database(spark, database)
    )


def publish_with_date_layouts(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the nine tables using additional date formats; return the clean sales.

    Also parses timestamps with seconds, date-only values and year-first dates.
    """
    database = catalog.open_database(spark, database)
    batch.publish_marts(Inputs(spark, sf_dir).raw, database, COMMON_DATE_FORMATS)
    return catalog.read_published_table(spark, database, "sales_clean")


def report_from_stored_database(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the nine tables to a folder, register them in a new database, and return all report metrics."""
    folder = output_folder(spark, output_dir)
    batch.publish_marts(
        Inputs(spark, sf_dir).raw, catalog.open_stored_database(spark, folder)
    )
    return reports.all_reports(spark, catalog.open_stored_database(spark, folder))


def build_dashboard_model(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Publish the clean lines as a fact table with four dimensions; return the denormalised facts."""
    inputs = Inputs(spark, sf_dir)
    tables = batch.publish_dashboard_model(
        inputs.raw, inputs.charge_codes, catalog.open_database(spark, database)
    )
    return dimensions.denormalise_facts(tables)


def load_csv_tables(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    compression: str | None = "gzip",
) -> DataFrame:
    """Write the nine tables as CSV and load them as all-string tables; return row, column and empty-cell counts.

    With ``compression=None``, the files are many times larger than the same tables in Parquet.
    """
    with intermediates(spark):
        tables = marts.build_marts(Inputs(spark, sf_dir).raw)
        paths = batch.write_csv_outputs(
            tables, output_folder(spark, output_dir), compression
        )
    database = catalog.open_database(spark, database)
    catalog.load_csv_tables(spark, paths, database)
    return marts.text_table_profile(
        {name: catalog.read_published_table(spark, database, name) for name in paths}
    )
