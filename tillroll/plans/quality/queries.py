"""Data-quality checks on raw rows and clean invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality, repairs
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def rejected_lines(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows that fail validation, leaving them unchanged for later repair."""
    rejected = quality.rejected_lines(Inputs(spark, sf_dir).raw)
    return save_output(rejected, output_dir, "rejected_lines")


def duplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines that cleaning deduplicates, with the occurrence count of each."""
    return quality.duplicate_lines(Inputs(spark, sf_dir).raw)


def raw_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column: missing, blank and unparseable values, cardinality and most frequent value."""
    return quality.raw_column_profile(Inputs(spark, sf_dir).raw)


def double_processed_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders that were re-entered within a day under a new invoice number."""
    return quality.double_processed_invoices(Inputs(spark, sf_dir).sales)


def inconsistent_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return invoices whose lines have conflicting customers, countries or timestamps."""
    return quality.inconsistent_invoices(Inputs(spark, sf_dir).sales)


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lines whose price differs from the product's median by more than a factor of five."""
    return quality.price_outliers(Inputs(spark, sf_dir).sales)


def missing_invoice_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoice numbers that never arrived or that cleaning rejected whole, for a completeness audit."""
    return quality.missing_invoice_numbers(Inputs(spark, sf_dir).raw)


def repaired_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise ISO dates, decimal commas and similar formats in rejected rows; return those now valid to reload."""
    return repairs.repaired_lines(Inputs(spark, sf_dir).raw)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return IDs, codes and countries that differ only in case or whitespace, with each variant's revenue."""
    return repairs.spelling_variants(Inputs(spark, sf_dir).sales)
