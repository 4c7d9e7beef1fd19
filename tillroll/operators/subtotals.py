"""Subtotals with exact distinct counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import month_start


def country_and_month() -> list[Column]:
    """Return the country (empty string if null) and month start dimension columns."""
    return [
        coalesce("country", lit("")).alias("country"),
        month_start("invoice_date").alias("month_start"),
    ]


def grain() -> Column:
    """Label a row's aggregation level over ``country_and_month``. Rolled-up dimensions are null."""
    by_country = col("country").isNotNull()
    by_month = col("month_start").isNotNull()
    label = (
        when(by_country & by_month, "country_month")
        .when(by_country, "country")
        .when(by_month, "month")
    )
    return label.otherwise("total").alias("grain")


def exact_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    distinct_cols: Mapping[str, str],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute a cube over ``dimensions``, with ``by_<dimension>`` flags marking the grouped dimensions.

    ``distinct_cols`` maps output names to the string columns to count distinct values of, and ``sums``
    lists the columns to sum. A plain cube shuffles every value once per grouping set. However, nearly every
    invoice belongs to a single cube cell, so its count is additive. Such values are pre-aggregated
    to a count per cell, and only the few that span multiple cells need a distinct count.
    """
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    is_first_measure = col("_measure") == next(iter(distinct_cols))
    cell_values = (
        df.select(
            *dimensions,
            *sums,
            *(col(column).alias(name) for name, column in distinct_cols.items()),
        )
        .unpivot([*dimensions, *sums], list(distinct_cols), "_measure", "_value")
        .groupBy(*dimensions, "_measure", "_value")
        .agg(
            lit(1).alias("_cell"),
            *(F.sum(when(is_first_measure, col(name))).alias(name) for name in sums),
        )
        .withColumn(
            "_spans", F.sum("_cell").over(Window.partitionBy("_measure", "_value")) > 1
        )
    )
    is_multi_cell = col("_spans")
    value = col("_value")
    pre_aggregated = cell_values.groupBy(
        *dimensions, "_measure", when(is_multi_cell, value).alias("_spanning")
    ).agg(count(when(~is_multi_cell, value)).alias("_confined"), *sum_exprs)
    count_exprs = []
    for name in distinct_cols:
        single_cell_count, multi_cell_value = (
            when(col("_measure") == name, col(column))
            for column in ("_confined", "_spanning")
        )
        count_exprs.append(
            (sum_or_zero(single_cell_count) + count_distinct(multi_cell_value)).alias(
                name
            )
        )
    grouping_flags = [(grouping(name) == 0).alias(f"by_{name}") for name in dimensions]
    return pre_aggregated.cube(*dimensions).agg(
        *grouping_flags, *sum_exprs, *count_exprs
    )
