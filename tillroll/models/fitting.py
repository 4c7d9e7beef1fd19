"""Shared utilities for fitting regressions and evaluating models against baselines."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    exp,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from tillroll.operators.frames import with_group_summary
from tillroll.operators.ordered import with_running_aggregates, total

# Weight of two pseudo-observations, labelled 0 and 1, that keep every fit well defined on degenerate data.
_PRIOR_WEIGHT = 1e-3


class Backtest(NamedTuple):
    """Predictions for a holdout period and their evaluation metrics as (metric, method, value) rows.

    Each model can also run without a holdout. It then predicts past the end of the data, where
    there is no ground truth yet and the metrics are meaningless.
    """

    predictions: DataFrame
    quality: DataFrame


def max_time_index(df: DataFrame, column: str) -> int:
    """Return the maximum of a day, week or minute index column, or 0 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or 0


def fit_regression(
    training_data: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    offset: Column | float = 0.0,
) -> Column:
    """Fit a 'gaussian', 'binomial' or 'poisson' ridge regression, and return its prediction as a column expression.

    ``offset`` is a fixed term in the linear predictor. With little training data, the fit stays close to it.
    """
    spark = training_data.sparkSession
    offset = lit(offset)
    prior = spark.range(2, numPartitions=1).select(
        "id", lit([0.0] * len(features)), lit(0.0), lit(_PRIOR_WEIGHT)
    )
    samples = training_data.select(
        label.cast("double"), array(*features), offset, lit(1.0)
    ).union(prior)
    samples = samples.toDF("label", "features", "offset", "weight").persist()
    try:
        regression = GeneralizedLinearRegression(
            family=family,
            regParam=1e-3 + 1 / samples.count(),
            tol=1e-3,
            offsetCol="offset",
            weightCol="weight",
        )
        model = regression.fit(
            samples.withColumn("features", array_to_vector("features"))
        )
    finally:
        samples.unpersist()
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    terms = (
        feature * round(float(coef), 8)
        for feature, coef in zip(features, model.coefficients)
    )
    linear_predictor = sum(terms, offset + round(model.intercept, 8))
    return {
        "gaussian": linear_predictor,
        "binomial": 1 / (1 + exp(-linear_predictor)),
        "poisson": exp(linear_predictor),
    }[family]


def measure(df: DataFrame, aggregates: Mapping[tuple[str, str], Column]) -> DataFrame:
    """Evaluate ``aggregates`` over ``df`` and return one (metric, method, value) row for each."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            lit(method).alias("method"),
            value.cast("double").alias("value"),
        )
        for (metric, method), value in aggregates.items()
    ]
    return df.agg(array(*metric_structs).alias("rows")).select(inline("rows"))


def forecast_errors(
    df: DataFrame, actual_col: str, forecast_cols: Mapping[str, str]
) -> DataFrame:
    """Compute each method's mean absolute error and the ratio of its forecast total to the actual total."""
    errors = {}
    for method, forecast_col in forecast_cols.items():
        errors["mean_absolute_error", method] = avg(
            F.abs(col(forecast_col) - col(actual_col))
        )
        errors["share_of_actual_total", method] = try_divide(
            F.sum(forecast_col), F.sum(actual_col)
        )
    return measure(df, errors)


def area_under_roc(
    df: DataFrame, label_col: str, scores: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact ROC AUC of each method's score, counting tied positive-negative pairs as half."""
    scored = df.select(
        label_col,
        *(score.cast("double").alias(method) for method, score in scores.items())
    )
    counts_by_score = (
        scored.unpivot(label_col, list(scores), "method", "score")
        .groupBy("method", "score")
        .agg(
            count_if(label_col).cast("double").alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    cumulative_counts = with_running_aggregates(
        counts_by_score, ["method"], ["score"], {"not_above": total(col("negatives"))}
    )
    auc = expr(
        "try_divide(sum(positives * (not_above - negatives / 2)), sum(positives) * sum(negatives))"
    )
    return cumulative_counts.groupBy(
        lit("area_under_roc").alias("metric"), "method"
    ).agg(auc.alias("value"))


def rank_correlation(
    df: DataFrame, key_col: str, actual_col: str, forecast_cols: Mapping[str, str]
) -> DataFrame:
    """Compute Spearman's correlation of each method's forecast with ``actual_col``, using average ranks for ties."""
    wide_values = df.select(
        key_col,
        actual_col,
        *(
            col(forecast_col).alias(method)
            for method, forecast_col in forecast_cols.items()
        )
    )
    value_cols = [actual_col, *forecast_cols]
    long_values = wide_values.unpivot(key_col, value_cols, "series", "value")
    cumulative_counts = with_running_aggregates(
        long_values.groupBy("series", "value").count(),
        ["series"],
        ["value"],
        {"last": total(col("count"))},
    )
    ranks = cumulative_counts.selectExpr(
        "series", "value", "last - (count - 1) / 2 AS rank"
    )
    ranked = (
        with_group_summary(long_values, ranks, ["series", "value"])
        .groupBy(key_col)
        .pivot("series", value_cols)
        .max("rank")
    )
    correlations = {
        ("rank_correlation", method): try_divide(
            covar_pop(actual_col, method), stddev_pop(actual_col) * stddev_pop(method)
        )
        for method in forecast_cols
    }
    return measure(ranked, correlations)
