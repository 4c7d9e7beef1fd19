"""Revenue tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import growth, revenue
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def monthly_revenue(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue, orders and units per calendar month, in chronological order."""
    months = revenue.monthly_revenue(Inputs(spark, sf_dir).sales)
    return save_output(months, output_dir, "monthly_revenue")


def revenue_by_country(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue, orders and customers per country, labelling those outside the top ten 'Other'."""
    countries = revenue.revenue_by_country(Inputs(spark, sf_dir).sales)
    return save_output(countries, output_dir, "revenue_by_country")


def country_group_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue for the top ten countries, plus one aggregate row for the rest."""
    return revenue.country_group_revenue(Inputs(spark, sf_dir).sales)


def revenue_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a cube of exact metrics over month, country and customer type."""
    return revenue.revenue_cube(Inputs(spark, sf_dir).sales)


def monthly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and year-to-date revenue."""
    return revenue.monthly_growth(Inputs(spark, sf_dir).sales)


def weekday_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return line count, order count and revenue by day of week and hour."""
    return revenue.weekday_hour_profile(Inputs(spark, sf_dir).sales)


def guest_revenue_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of lines and revenue that comes from guest checkouts."""
    return revenue.guest_revenue_share(Inputs(spark, sf_dir).sales)


def revenue_by_charge_kind(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue from merchandise, shipping, fees and other charges."""
    inputs = Inputs(spark, sf_dir)
    return revenue.revenue_by_charge_kind(inputs.sales, inputs.charge_codes)


def rolling_daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a gap-filled daily series of rolling revenue and active customers."""
    return revenue.rolling_daily_kpis(Inputs(spark, sf_dir).sales)


def product_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down monthly revenue change into volume, price, and products gained and lost."""
    return growth.product_revenue_bridge(Inputs(spark, sf_dir).sales)


def customer_revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down monthly revenue change into new, returning and inactive customers, expansion and contraction."""
    return growth.customer_revenue_bridge(Inputs(spark, sf_dir).sales)
