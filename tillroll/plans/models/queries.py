"""Models trained on the sales history. Predictive models are backtested on a holdout of the final weeks."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    anomalies,
    clusters,
    customer_outlook,
    demand,
    recommendations,
)
from tillroll.models import cancellation_risk as risk
from tillroll.models.fitting import Backtest
from tillroll.plans.inputs import Inputs
from tillroll.sources.tables import save_output


def _save_backtest_quality(
    backtest: Backtest, output_dir: str | None, name: str
) -> DataFrame:
    """Write model and baseline evaluation metrics to ``<name>_quality``, and return the predictions."""
    save_output(backtest.quality, output_dir, f"{name}_quality")
    return backtest.predictions


def rfm_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to five customer groups learned from recency, frequency and spend."""
    return clusters.rfm_clusters(Inputs(spark, sf_dir).sales)


def repeat_purchase_model(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each registered customer's probability of a repeat purchase within 90 days."""
    backtest = customer_outlook.repeat_purchase_model(
        Inputs(spark, sf_dir).sales_with_repeats
    )
    return _save_backtest_quality(backtest, output_dir, "repeat_purchase_model")


def customer_value_forecast(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each registered customer's spend over the next 90 days."""
    backtest = customer_outlook.customer_value_forecast(Inputs(spark, sf_dir).sales)
    return _save_backtest_quality(backtest, output_dir, "customer_value_forecast")


def product_recommendations(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products to each registered customer, excluding those already purchased."""
    inputs = Inputs(spark, sf_dir)
    backtest = recommendations.product_recommendations(
        inputs.sales_with_repeats, inputs.charge_codes
    )
    return _save_backtest_quality(backtest, output_dir, "product_recommendations")


def demand_forecast(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast weekly unit demand for each product over a four-week horizon."""
    inputs = Inputs(spark, sf_dir)
    return _save_backtest_quality(
        demand.demand_forecast(inputs.sales, inputs.charge_codes),
        output_dir,
        "demand_forecast",
    )


def cancellation_risk(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each recent order's probability of full or partial cancellation within 30 days."""
    inputs = Inputs(spark, sf_dir)
    return _save_backtest_quality(
        risk.cancellation_risk(inputs.sales, inputs.cancelled),
        output_dir,
        "cancellation_risk",
    )


def unusual_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all orders by anomaly score for manual review, with the main reason for each."""
    return anomalies.unusual_invoices(Inputs(spark, sf_dir).sales)
