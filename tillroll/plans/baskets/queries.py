"""Queries over the product sets of invoices and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, similarity
from tillroll.plans.inputs import Inputs


def basket_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-purchased product pairs with support, confidence and lift."""
    inputs = Inputs(spark, sf_dir)
    return baskets.basket_pairs(inputs.sales_with_repeats, inputs.charge_codes)


def frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all sets of products frequently ordered together, as candidates for bundles."""
    inputs = Inputs(spark, sf_dir)
    return baskets.frequent_itemsets(inputs.sales_with_repeats, inputs.charge_codes)


def anchor_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    inputs = Inputs(spark, sf_dir)
    return baskets.anchor_products(inputs.sales_with_repeats, inputs.charge_codes)


def similar_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of customers with similar product sets, such as branches of one chain."""
    inputs = Inputs(spark, sf_dir)
    return similarity.similar_customers(inputs.sales_with_repeats, inputs.charge_codes)
