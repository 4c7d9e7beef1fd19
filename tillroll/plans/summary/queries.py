"""Summary metrics for a full pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import summary
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def sales_summary(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row of summary metrics, including row retention and best sellers."""
    inputs = Inputs(spark, sf_dir)
    metrics = summary.sales_summary(inputs.raw, inputs.sales, inputs.cancelled)
    return save_output(metrics, output_dir, "sales_summary")


def conversion_funnel(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four funnel stages, from orders placed to repeat customers."""
    funnel = summary.conversion_funnel(Inputs(spark, sf_dir).sales_with_repeats)
    return save_output(funnel, output_dir, "conversion_funnel")


def order_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total revenue, order count and average order value, including guest checkouts."""
    return summary.order_value(Inputs(spark, sf_dir).sales)


def order_value_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order with its value and exact quartile."""
    return summary.order_value_quartiles(Inputs(spark, sf_dir).sales)


def cancellation_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cancellation invoices as a percentage of all invoices."""
    inputs = Inputs(spark, sf_dir)
    return summary.cancellation_rate(inputs.sales_with_repeats, inputs.cancelled)


def repeat_customer_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentage of registered customers who ordered more than once."""
    return summary.repeat_customer_rate(Inputs(spark, sf_dir).sales_with_repeats)


def row_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw rows retained as clean lines and as cancellations."""
    inputs = Inputs(spark, sf_dir)
    return summary.row_retention(inputs.raw, inputs.sales, inputs.cancelled)
