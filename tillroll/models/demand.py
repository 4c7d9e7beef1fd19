"""Four-week demand forecast per product: weekly units = expected invoice line count * mean units per line.

Most products have too few sales for a per-product model. A single global Poisson regression predicts the
line count. It is trained on rolling-origin snapshots of the full history, with short- and long-term sales
rates, lead time and seasonality as features. Modelling line counts makes it robust to mistyped quantities.
"""

import math
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    exp,
    explode,
    floor,
    inline,
    lit,
    log,
    log1p,
    map_from_arrays,
    struct,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import day_number
from tillroll.models.fitting import Backtest, fit_regression, forecast_errors
from tillroll.operators.cleaning import merchandise
from tillroll.operators.frames import with_group_summary
from tillroll.workspace import materialise

HORIZON_WEEKS = 4
YEAR_WEEKS = 52
QUARTER_WEEKS = 13
HALF_LIVES_WEEKS = (3, QUARTER_WEEKS, YEAR_WEEKS)

# A line at this multiple of its product's typical quantity gets half weight, as it may be a data entry error.
OUTLIER_MULTIPLE = 50

# Weeks are counted from Monday, 5 January 1970.
_FIRST_MONDAY = 4


def _seasonal_log_ratio(
    weekly_totals: Mapping[int, float], origin: int, lead: int
) -> float:
    """Return last year's log ratio of mean line counts around the target week to the quarter before ``origin``."""
    year_ago = origin - YEAR_WEEKS
    target_mean = fmean(
        weekly_totals.get(week, 0)
        for week in range(year_ago + lead - 1, year_ago + lead + 2)
    )
    trailing_mean = fmean(
        weekly_totals.get(week, 0) for week in range(year_ago - QUARTER_WEEKS, year_ago)
    )
    has_history = (
        target_mean and trailing_mean and min(weekly_totals) <= year_ago - QUARTER_WEEKS
    )
    return round(math.log(target_mean / trailing_mean), 8) if has_history else 0.0


def _product_snapshots(
    weekly: DataFrame, weekly_totals: Mapping[int, float], origins: list[int]
) -> DataFrame:
    """Build features and actual lines and units for each forecast origin, previously sold product and lead."""
    age = col("age")
    units = col("quantity") * col("lines")
    history_age = when(age >= 0, age)
    seasonality = [
        [
            _seasonal_log_ratio(weekly_totals, origin, lead)
            for lead in range(HORIZON_WEEKS)
        ]
        for origin in origins
    ]
    targets = [
        struct(
            lit(lead).alias("lead"),
            sum_or_zero(when(age == -1 - lead, col("lines"))).alias("actual_lines"),
            sum_or_zero(when(age == -1 - lead, units)).alias("actual_units"),
        )
        for lead in range(HORIZON_WEEKS)
    ]
    return (
        weekly.withColumn("origin", explode(lit(origins)))
        .withColumn("age", col("origin") - col("week") - 1)
        .filter(age >= -HORIZON_WEEKS)
        .groupBy("stock_code", "origin")
        .agg(
            F.min(history_age).alias("idle"),
            (F.max(history_age) + 1).alias("listed"),
            *(
                F.sum(col("lines") * 0.5 ** (history_age / half_life)).alias(
                    f"lines_{half_life}"
                )
                for half_life in HALF_LIVES_WEEKS
            ),
            sum_or_zero(when(age == 0, units)).alias("last_week"),
            array(*targets).alias("ahead"),
        )
        .filter("idle IS NOT NULL")
        .select("*", inline("ahead"))
        .withColumn(
            "season",
            map_from_arrays(lit(origins), lit(seasonality))[col("origin")][col("lead")],
        )
        .drop("ahead")
    )


def _robust_mean_quantity(weekly: DataFrame) -> DataFrame:
    """Return each product's mean quantity per line, downweighting outliers far above its geometric mean."""
    line_count = col("lines")
    quantity = col("quantity")
    geometric_means = weekly.groupBy("stock_code").agg(
        exp(F.sum(line_count * log(quantity)) / F.sum(line_count)).alias("typical")
    )
    weight = line_count / (1 + (quantity / col("typical") / OUTLIER_MULTIPLE) ** 4)
    weighted_mean = (F.sum(weight * quantity) / F.sum(weight)).alias("units_per_line")
    return (
        with_group_summary(weekly, geometric_means, ["stock_code"])
        .groupBy("stock_code")
        .agg(weighted_mean)
    )


def demand_forecast(
    sales: DataFrame, charge_codes: DataFrame, test_weeks: int = HORIZON_WEEKS
) -> Backtest:
    """Forecast four weeks, starting ``test_weeks`` before the latest sales week. The baseline repeats the prior week."""
    week = floor((day_number() - _FIRST_MONDAY) / 7).cast("int").alias("week")
    weekly = materialise(
        sales.groupBy("stock_code", week, "quantity").agg(count("*").alias("lines")),
        "weekly",
    )
    # Safe to collect: one row per calendar week.
    weekly_totals = dict(weekly.groupBy("week").sum("lines").collect())
    test_origin = max(weekly_totals, default=0) - test_weeks
    train_origins = {
        week - (week - test_origin) % HORIZON_WEEKS
        for week in weekly_totals
        if week < test_origin
    }
    weekly = merchandise(weekly, charge_codes)
    snapshots = materialise(
        _product_snapshots(
            weekly, weekly_totals, [*sorted(train_origins), test_origin]
        ),
        "snapshots",
    )

    short_term, medium_term, long_term = (
        log(
            col(f"lines_{half_life}")
            * (1 - 0.5 ** (1 / half_life))
            / (1 - 0.5 ** (col("listed") / half_life))
            + 0.02
        )
        for half_life in HALF_LIVES_WEEKS
    )
    # Use the product's medium-term log rate as the offset so that forecasts scale with its sales volume.
    features = [
        short_term - medium_term,
        long_term - medium_term,
        log1p("idle"),
        log("listed"),
        col("lead"),
        col("season"),
    ]
    training_data = snapshots.filter(col("origin") < test_origin)
    predicted_lines = fit_regression(
        training_data, features, col("actual_lines"), "poisson", offset=medium_term
    )
    mean_quantities = _robust_mean_quantity(weekly.filter(col("week") < test_origin))
    predictions = (
        with_group_summary(
            snapshots.filter(col("origin") == test_origin),
            mean_quantities,
            ["stock_code"],
        )
        .withColumn("predicted_units", predicted_lines * col("units_per_line"))
        .withColumn(
            "week_start",
            date_from_unix_date((col("origin") + col("lead")) * 7 + _FIRST_MONDAY),
        )
    )
    errors = forecast_errors(
        predictions,
        "actual_units",
        {"model": "predicted_units", "last_week": "last_week"},
    )
    return Backtest(
        predictions.select(
            "stock_code", "week_start", "predicted_units", "actual_units"
        ),
        errors,
    )
