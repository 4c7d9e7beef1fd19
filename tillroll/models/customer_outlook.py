"""Predict each registered customer's repeat purchase probability and spend over the next 90 days.

Snapshots are built at rolling forecast origins, one step apart, over the whole history. At each origin,
a customer's features come from the purchases up to then and the labels from the following step. A step
is the forecast horizon, or a third of the history if that is shorter. The models are trained on the
steps that ended by the cutoff, and evaluated on the horizon after it.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillroll.functions.money import exact_total
from tillroll.functions.times import MINUTES_PER_DAY, minute_number
from tillroll.models.fitting import (
    Backtest,
    area_under_roc,
    fit_regression,
    forecast_errors,
    max_time_index,
    rank_correlation,
)
from tillroll.operators.cleaning import account
from tillroll.workspace import run_concurrently, materialise

HORIZON_DAYS = 90

# The origin about a year before the cutoff, in the same season.
YEAR_AGO_ORIGIN = 4

# Half-life of a purchase's weight in a customer's time-decayed activity score.
HALF_LIFE_DAYS = 180

# The activity score at which a customer's own history and the model are weighted equally.
CREDIBLE_ACTIVITY = 30


class Snapshots(NamedTuple):
    """Customer snapshots at the cutoff and at earlier origins, and the number of steps per horizon."""

    present: DataFrame
    past: DataFrame
    steps: float


def customer_snapshots(sales: DataFrame, test_days: int) -> Snapshots:
    """Build one row per origin and customer seen by then. Origin 0 is the cutoff, ``test_days`` before the last sale.

    Only steps with a sale get an origin, so an outlier date centuries in the past adds one rather than thousands.
    """
    visits = sales.groupBy(account(), minute_number().alias("minute")).agg(
        exact_total().alias("revenue")
    )
    visits = materialise(visits, "visits")
    days_to_cutoff = (
        lit(max_time_index(visits, "minute") - test_days * MINUTES_PER_DAY)
        - col("minute")
    ) / MINUTES_PER_DAY
    history_days = max(visits.agg(F.max(days_to_cutoff)).first()[0] or 0, 1)
    step_days = min(HORIZON_DAYS, math.ceil(history_days / 3))
    origins_with_sales = (
        visits.filter(days_to_cutoff >= 0)
        .select(floor(days_to_cutoff / step_days) + 1)
        .distinct()
    )
    origins = [0, *sorted(origin for (origin,) in origins_with_sales.collect())]

    age = col("age")
    revenue = col("revenue")
    origin = col("origin")
    observed_age = when(age >= 0, age)
    snapshots = (
        visits.filter("customer_id IS NOT NULL")
        .withColumn("origin", explode(lit(origins)))
        .withColumn("age", days_to_cutoff - origin * step_days)
        .filter(age >= when(origin == 0, -HORIZON_DAYS).otherwise(-step_days))
        .groupBy("customer_id", "origin")
        .agg(
            count(observed_age).alias("visits"),
            F.min(observed_age).alias("silence"),
            F.max(observed_age).alias("tenure"),
            F.sum(F.pow(0.5, observed_age / HALF_LIFE_DAYS).cast("decimal(8,7)"))
            .cast("double")
            .alias("activity"),
            exact_total(when(age >= 0, revenue)).alias("spent"),
            exact_total(when(observed_age < HORIZON_DAYS, revenue)).alias(
                "spent_lately"
            ),
            bool_or(age < 0).alias("bought_again"),
            exact_total(when(age < 0, revenue)).alias("actual_revenue"),
        )
        .withColumn(
            "observed_days", greatest(history_days - origin * step_days, lit(1.0))
        )
    )
    snapshots = materialise(snapshots.filter("visits > 0"), "snapshots")
    return Snapshots(
        snapshots.filter(origin == 0),
        snapshots.filter(origin > 0),
        HORIZON_DAYS / step_days,
    )


def _purchase_features() -> list[Column]:
    """Return log-scaled recency, tenure, frequency, history-adjusted activity, and recency in purchase intervals."""
    activity = col("activity") / (1 - F.pow(0.5, col("observed_days") / HALF_LIFE_DAYS))
    relative_recency = col("silence") * col("visits") / (col("tenure") + 30)
    return [
        log1p("silence"),
        log1p("tenure"),
        log("visits"),
        log1p(activity),
        log1p(relative_recency),
    ]


def _predict_purchase_probability(snapshots: Snapshots) -> Column:
    """Predict the probability of a purchase in at least one step of the horizon."""
    step_probability = fit_regression(
        snapshots.past, _purchase_features(), col("bought_again"), "binomial"
    )
    return 1 - F.pow(1 - step_probability, snapshots.steps)


def repeat_purchase_model(sales: DataFrame, test_days: int = HORIZON_DAYS) -> Backtest:
    """Predict each customer's repeat purchase probability by logistic regression. The baseline is recency alone."""
    snapshots = customer_snapshots(sales, test_days)
    scored = snapshots.present.withColumn(
        "probability", _predict_purchase_probability(snapshots)
    )
    methods = {"model": col("probability"), "latest_purchase": -col("silence")}
    return Backtest(
        scored.select("customer_id", "probability", "bought_again"),
        area_under_roc(scored, "bought_again", methods),
    )


def _apply_seasonal_adjustment(
    train_df: DataFrame, forecast: Column, weight: Column
) -> Column:
    """Scale the forecast by the weighted ratio of actual to forecast revenue in the same season a year ago.

    The forecast is unchanged unless a full horizon was observed before that origin.
    """
    year_ago_df = train_df.filter(
        (col("origin") == YEAR_AGO_ORIGIN) & (col("observed_days") >= HORIZON_DAYS)
    )
    actual = F.sum(weight * col("actual_revenue"))
    expected = F.sum(weight * forecast)
    (seasonal_factor,) = year_ago_df.agg(
        F.round(try_divide(actual, expected), 6)
    ).first()
    return forecast * (seasonal_factor or 1.0)


def customer_value_forecast(
    sales: DataFrame, test_days: int = HORIZON_DAYS
) -> Backtest:
    """Forecast each customer's spend. The baselines are the spend in the last horizon and the spend to date.

    The model multiplies the purchase probability by the typical spend given a purchase. It is
    unreliable for unusually large accounts, so the more often a customer buys, the more weight
    the forecast gives to that customer's own recent run rate.
    """
    snapshots = customer_snapshots(sales, test_days)
    train_df = snapshots.past
    spend_features = [*_purchase_features(), log1p(col("spent") / col("visits"))]
    run_rate = col("spent_lately") * greatest(
        HORIZON_DAYS / col("observed_days"), lit(1.0)
    )
    probability, log_spend, run_rate_forecast = run_concurrently(
        sales.sparkSession,
        lambda: _predict_purchase_probability(snapshots),
        lambda: fit_regression(
            train_df.filter("bought_again"),
            spend_features,
            log1p("actual_revenue"),
            "gaussian",
        ),
        lambda: _apply_seasonal_adjustment(train_df, run_rate, lit(1)),
    )
    model_weight = CREDIBLE_ACTIVITY / (col("activity") + CREDIBLE_ACTIVITY)
    model_forecast = _apply_seasonal_adjustment(
        train_df, probability * greatest(expm1(log_spend), lit(0.0)), model_weight
    )
    blended = model_weight * model_forecast + (1 - model_weight) * run_rate_forecast
    scored = snapshots.present.withColumn("predicted_revenue", blended)
    errors = forecast_errors(
        scored,
        "actual_revenue",
        {"model": "predicted_revenue", "last_horizon": "spent_lately"},
    )
    rankings = {"model": "predicted_revenue", "spend_to_date": "spent"}
    correlations = rank_correlation(scored, "customer_id", "actual_revenue", rankings)
    return Backtest(
        scored.select("customer_id", "predicted_revenue", "actual_revenue"),
        errors.union(correlations),
    )
