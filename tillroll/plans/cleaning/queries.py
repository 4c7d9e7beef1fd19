"""Queries for the cleaning pipeline and its three outputs."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, cleaning
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import output_folder, save_output


def parse_invoice_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw rows with a valid day-first date into typed rows and add calendar columns."""
    return cleaning.add_calendar_columns(
        cleaning.parse_invoice_dates(Inputs(spark, sf_dir).raw)
    )


def clean_sales(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales_clean, cancellations and cleaning_log in one run, and return the clean lines."""
    folder = output_folder(spark, output_dir)
    return audit.clean_with_audit(
        Inputs(spark, sf_dir).raw, lambda df, name: save_output(df, folder, name)
    ).sales


def cancelled_lines(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cancellation lines to a separate table."""
    return save_output(Inputs(spark, sf_dir).cancelled, output_dir, "cancellations")


def cleaning_log(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the number of raw rows dropped by each cleaning step, with the reason."""
    return save_output(
        audit.cleaning_log(Inputs(spark, sf_dir).raw), output_dir, "cleaning_log"
    )
