"""Analyses of registered customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers, retention
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def rfm_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recency, frequency and spend of every registered customer."""
    return customers.rfm_metrics(Inputs(spark, sf_dir).sales)


def customer_segments(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every registered customer's quartile scores and segment."""
    segments = customers.customer_segments(Inputs(spark, sf_dir).sales)
    return save_output(segments, output_dir, "customer_segments")


def customer_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's exact rank by order count and by spend."""
    return customers.customer_ranks(Inputs(spark, sf_dir).sales)


def segment_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-end snapshots of each customer's score and segment."""
    return customers.segment_history(Inputs(spark, sf_dir).sales)


def segment_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise customer transitions between segments over the last 90 days."""
    return customers.segment_migration(Inputs(spark, sf_dir).sales)


def segment_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each segment's top ten products and their customer reach."""
    inputs = Inputs(spark, sf_dir)
    return customers.segment_top_products(inputs.sales, inputs.charge_codes)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new customers."""
    return retention.cohort_retention(Inputs(spark, sf_dir).sales)


def repurchase_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each repeat customer's intervals between orders and flag overdue customers."""
    return retention.repurchase_intervals(Inputs(spark, sf_dir).sales_with_repeats)


def time_to_second_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate time to second order by week, treating customers who haven't reordered as right-censored."""
    return retention.time_to_second_order(Inputs(spark, sf_dir).sales_with_repeats)


def customer_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the concentration of each country's revenue among its largest customers."""
    return customers.customer_concentration(Inputs(spark, sf_dir).sales)
