"""Approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import estimates
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def approx_distinct_counts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches per country and month, and roll them up to estimate order and customer counts at every grain."""
    sketches = estimates.distinct_count_summaries(Inputs(spark, sf_dir).sales)
    return estimates.roll_up_distinct_counts(
        save_output(sketches, output_dir, "distinct_count_summaries")
    )


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate order value quantiles per country."""
    return estimates.approx_order_value_quantiles(Inputs(spark, sf_dir).sales)


def approx_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment customers using approximate quartile edges, without ranking them."""
    return estimates.approx_customer_segments(Inputs(spark, sf_dir).sales)


def approx_frequent_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the most frequent products by line count, without counting every product."""
    return estimates.approx_frequent_products(Inputs(spark, sf_dir).sales)
