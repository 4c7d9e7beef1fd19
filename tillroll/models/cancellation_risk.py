"""Predict the probability that an order is fully or partially cancelled within 30 days.

Time is split into 30-day periods, and period 0 ends at the training cutoff. An order's label is final
by the end of the next period, so to avoid leakage its features only use outcomes from at least two
periods before its own. The model is trained on all orders up to the cutoff. Those in period 0 are
right-censored at the cutoff, and the model adjusts for their shorter exposure.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    log,
    try_divide,
    when,
)

from tillroll.functions.times import MINUTES_PER_DAY, minute_number
from tillroll.models.fitting import (
    Backtest,
    area_under_roc,
    fit_regression,
    max_time_index,
)
from tillroll.operators.cleaning import account
from tillroll.schema import PURCHASE_KEYS
from tillroll.workspace import materialise

PERIOD_MINUTES = 30 * MINUTES_PER_DAY
TEST_PERIODS = 3
ORDER_KEY_COLUMNS = ["customer_id", "invoice_no"]


def _period_index(minute_col: str, cutoff: int) -> Column:
    return ceil((col(minute_col) - cutoff) / PERIOD_MINUTES)


def _label_lines(lines: DataFrame, cancellations: DataFrame, cutoff: int) -> DataFrame:
    """Label each line with its order's period and whether the customer cancelled that stock code within 30 days.

    The 30 days after an order end in the next period, so the last cancellation in the order's period and the
    first in the next determine the label. Each line joins at most one row, however many cancellations there are.
    For orders in period 0, ``seen`` and ``seen_undone`` exclude events after the cutoff.
    """
    order_times = materialise(
        lines.groupBy(*ORDER_KEY_COLUMNS).agg(F.min("minute").alias("ordered")),
        "order_times",
    )
    cancellation_times = (
        cancellations.select(
            *PURCHASE_KEYS,
            minute_number().alias("minute"),
            explode(lit([0, 1])).alias("later"),
        )
        .groupBy(
            *PURCHASE_KEYS,
            (_period_index("minute", cutoff) - col("later")).alias("period"),
        )
        .agg(
            expr("max(IF(later = 0, minute, NULL)) last_own"),
            expr("min(IF(later = 1, minute, NULL)) first_next"),
        )
    )
    deadline = col("ordered") + PERIOD_MINUTES
    cancelled_in_period = col("last_own") >= col("ordered")
    is_uncensored = col("period") != 0
    is_cancelled = cancelled_in_period | (col("first_next") <= deadline)
    return (
        lines.join(order_times, ORDER_KEY_COLUMNS)
        .withColumn("period", _period_index("ordered", cutoff))
        .filter(col("period") <= TEST_PERIODS)
        .join(
            materialise(cancellation_times, "nearby_cancellations"),
            [*PURCHASE_KEYS, "period"],
            "left",
        )
        .select(
            *ORDER_KEY_COLUMNS,
            "stock_code",
            "period",
            coalesce(is_cancelled, lit(False)).alias("undone"),
            coalesce(
                is_cancelled & (is_uncensored | cancelled_in_period), lit(False)
            ).alias("seen_undone"),
            when(is_uncensored, PERIOD_MINUTES)
            .otherwise(cutoff + 1 - col("ordered"))
            .alias("exposure"),
            (is_uncensored | (col("minute") <= cutoff)).alias("seen"),
            # A line added after the deadline isn't available yet when the label becomes final.
            (col("minute") <= deadline).alias("timely"),
        )
    )


def _smoothed_cancellation_log_ratio(
    outcomes: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return log(actual / expected cancellations) per ``key`` and period from final labels, shrunk towards 0 if few."""
    counts = outcomes.groupBy(key, "period").agg(
        count("*").alias("cases"), count_if("undone").alias("undone")
    )
    observed = outcomes.filter("period <= 0 AND seen")
    (base_rate,) = observed.agg(
        try_divide(count_if("seen_undone") * PERIOD_MINUTES, F.sum("exposure"))
    ).first()
    history_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    ratio = (F.sum("undone").over(history_window) + 1) / (
        F.sum("cases").over(history_window) * (base_rate or 0.0) + 1
    )
    return materialise(
        counts.select(key, "period", log(ratio).alias(output_col)), output_col
    )


def cancellation_risk(
    sales: DataFrame, cancellations: DataFrame, test_days: int = 30
) -> Backtest:
    """Score the 90 days of orders ending ``test_days`` before the latest sale. The baseline is the line count."""
    lines = materialise(
        sales.select(
            account(), "invoice_no", "stock_code", minute_number().alias("minute")
        ),
        "lines",
    )
    cutoff = (
        max_time_index(lines, "minute")
        - test_days * MINUTES_PER_DAY
        - TEST_PERIODS * PERIOD_MINUTES
    )
    lines = materialise(
        _label_lines(lines.dropna(subset=ORDER_KEY_COLUMNS), cancellations, cutoff),
        "outcomes",
    )
    within_deadline = col("timely")
    is_observed = col("timely") & col("seen")
    orders = (
        lines.join(
            _smoothed_cancellation_log_ratio(
                lines.filter(within_deadline), "stock_code", "product_record"
            ),
            ["stock_code", "period"],
            "left",
        )
        .groupBy(*ORDER_KEY_COLUMNS, "period")
        .agg(
            count("*").alias("lines"),
            count_if(is_observed).alias("seen_lines"),
            bool_or(is_observed).alias("seen"),
            F.max("exposure").alias("exposure"),
            F.round(avg(when(is_observed, col("product_record"))), 6).alias(
                "product_record"
            ),
            bool_or(is_observed & col("seen_undone")).alias("seen_undone"),
            bool_or(within_deadline & col("undone")).alias("undone"),
            bool_or("undone").alias("was_cancelled"),
        )
    )
    orders = materialise(orders, "orders")
    orders = orders.join(
        _smoothed_cancellation_log_ratio(orders, "customer_id", "customer_record"),
        ["customer_id", "period"],
    ).fillna(0.0)
    log_ratios = [col("customer_record"), col("product_record")]
    features = [log("seen_lines"), log(col("exposure") / PERIOD_MINUTES), *log_ratios]
    # Use the log rate ratios as an offset, so each has a coefficient of 1 unless the training data shows otherwise.
    risk = fit_regression(
        orders.filter("period <= 0"),
        features,
        col("seen_undone"),
        "binomial",
        offset=sum(log_ratios),
    )
    scored = orders.filter("period > 0").withColumn("probability", risk)
    methods = {"model": col("probability"), "number_of_lines": col("lines")}
    return Backtest(
        scored.select(*ORDER_KEY_COLUMNS, "probability", "was_cancelled"),
        area_under_roc(scored, "was_cancelled", methods),
    )
