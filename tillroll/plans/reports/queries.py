"""Queries that publish a report's source table and then run the report.

If the tables are already published, call ``tillroll.reports`` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll import reports
from tillroll.operators import audit, customers, products, revenue, summary
from tillroll.plans.inputs import Inputs
from tillroll.sources.catalog import open_database, publish_table


def _publish_table(df: DataFrame, name: str, database: str | None) -> str:
    """Publish ``df`` as a table and return the database name."""
    database = open_database(df.sparkSession, database)
    publish_table(df, name, database)
    return database


def report_headline_kpis(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report revenue, orders, customers and average order value for registered customers."""
    return reports.headline_kpis(
        spark, _publish_table(Inputs(spark, sf_dir).sales, "sales_clean", database)
    )


def report_monthly_trend(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the monthly revenue trend in chronological order."""
    months = revenue.monthly_revenue(Inputs(spark, sf_dir).sales)
    return reports.monthly_trend(
        spark, _publish_table(months, "monthly_revenue", database)
    )


def report_top_countries(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the top ten countries by revenue."""
    countries = revenue.revenue_by_country(Inputs(spark, sf_dir).sales)
    return reports.top_countries(
        spark, _publish_table(countries, "revenue_by_country", database)
    )


def report_top_products(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the twenty best-selling products, labelled by description."""
    top_products = products.top_products(Inputs(spark, sf_dir).sales)
    return reports.top_products(
        spark, _publish_table(top_products, "top_products", database)
    )


def report_segment_breakdown(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the size, share and average spend of each customer segment."""
    segments = customers.customer_segments(Inputs(spark, sf_dir).sales)
    return reports.segment_breakdown(
        spark, _publish_table(segments, "customer_segments", database)
    )


def report_funnel(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the conversion funnel in stage order."""
    funnel = summary.conversion_funnel(Inputs(spark, sf_dir).sales_with_repeats)
    return reports.funnel(spark, _publish_table(funnel, "conversion_funnel", database))


def report_cancellations_by_country(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report the ten countries with the most cancellation lines."""
    cancelled = Inputs(spark, sf_dir).cancelled
    return reports.cancellations_by_country(
        spark, _publish_table(cancelled, "cancellations", database)
    )


def report_cleaning_audit(
    spark: SparkSession, sf_dir: str, database: str | None = None
) -> DataFrame:
    """Report how many rows each cleaning step removed and why, highest count first."""
    cleaning_log = audit.cleaning_log(Inputs(spark, sf_dir).raw)
    return reports.cleaning_audit(
        spark, _publish_table(cleaning_log, "cleaning_log", database)
    )
