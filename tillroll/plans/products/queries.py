"""Product-level queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import products
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def top_products(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top twenty products in descending order of revenue."""
    ranked_products = products.top_products(Inputs(spark, sf_dir).sales)
    return save_output(ranked_products, output_dir, "top_products")


def top_merchandise_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's top twenty products, excluding shipping and other charges."""
    inputs = Inputs(spark, sf_dir)
    return products.top_merchandise_by_country(inputs.sales, inputs.charge_codes)


def product_pareto(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all products by revenue and flag those that make up the first 80% of cumulative revenue."""
    return products.product_pareto(Inputs(spark, sf_dir).sales)


def product_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one record per stock code, resolving conflicting descriptions."""
    inputs = Inputs(spark, sf_dir)
    return products.product_catalog(inputs.sales, inputs.charge_codes)


def link_product_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link stock codes that belong to the same renamed or recoded product, and sum their revenue."""
    return products.link_product_codes(Inputs(spark, sf_dir).sales)


def price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's list price history as validity intervals."""
    return products.price_history(Inputs(spark, sf_dir).sales)


def price_elasticity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand."""
    inputs = Inputs(spark, sf_dir)
    return products.price_elasticity(inputs.sales, inputs.charge_codes)
