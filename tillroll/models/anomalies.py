"""Anomaly detection: rank invoices for manual review by how far they deviate from product and customer norms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from tillroll.functions.money import exact_total
from tillroll.operators.cleaning import account
from tillroll.operators.ordered import ordinal_rank
from tillroll.operators.spreading import with_lookup_join_hint
from tillroll.workspace import materialise

# Anomaly signals and the explanation shown to the reviewer for each.
SIGNALS = {
    "price": "a price far from the product's usual one",
    "quantity": "a quantity far from the product's usual one",
    "value": "a total far from the customer's usual one",
    "size": "far more or fewer lines than the customer usually orders",
}

# Weight of the pooled variance, in pseudo-observations, in each group's variance estimate.
PRIOR_OBSERVATIONS = 5

# Variance floor on the log scale, so that a 1% change is never an outlier in an otherwise constant group.
MIN_VARIANCE = 1e-4


def _leave_one_out_z_scores(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Replace each measure with its absolute z-score relative to the other rows of its group.

    Each row is excluded from its group's statistics so that an outlier can't mask itself. Single-row groups score 0.
    """
    moments = [
        struct(avg(name).alias("mean"), var_pop(name).alias("variance")).alias(name)
        for name in measures
    ]
    group_stats = materialise(
        df.groupBy(col(key).alias("key")).agg(count("*").alias("n"), *moments), "norms"
    )
    pooled_vars = group_stats.agg(
        *(
            expr(f"try_divide(sum(n * {name}.variance), sum(n - 1))")
            for name in measures
        )
    ).first()
    n, z_scores = col("norm.n"), {}
    for name, prior in zip(measures, pooled_vars):
        residual = col(name) - col(f"norm.{name}.mean")
        row_sum_sq = try_divide(residual * residual * n, n - 1)
        other_sum_sq = greatest(n * col(f"norm.{name}.variance") - row_sum_sq, lit(0.0))
        variance = (
            other_sum_sq + PRIOR_OBSERVATIONS * max(prior or 0.0, MIN_VARIANCE)
        ) / (n - 2 + PRIOR_OBSERVATIONS)
        z_scores[name] = coalesce(
            sqrt(row_sum_sq / greatest(variance, lit(MIN_VARIANCE))), lit(0.0)
        )
    stats_lookup = with_lookup_join_hint(group_stats.select(struct("*").alias("norm")))
    return (
        df.join(stats_lookup, col(key).eqNullSafe(col("norm.key")))
        .withColumns(z_scores)
        .drop("norm")
    )


def unusual_invoices(sales: DataFrame) -> DataFrame:
    """Rank every order (invoice number and customer pair) by descending anomaly score, with its main reason.

    Prices and quantities are compared with the product's other lines, and an order's value and size
    with the customer's other orders, all on a log scale. Guests form a single group with a
    null customer_id. The score is the Euclidean norm of the four deviations.
    """
    log_cols = [log("unit_price").alias("price"), log("quantity").alias("quantity")]
    lines = sales.filter("invoice_no IS NOT NULL").select(
        "invoice_no", account(), "stock_code", "revenue", *log_cols
    )
    orders = (
        _leave_one_out_z_scores(
            materialise(lines, "lines"), "stock_code", ["price", "quantity"]
        )
        .groupBy("invoice_no", "customer_id")
        .agg(
            count("*").alias("line_count"),
            exact_total().alias("order_value"),
            F.max("price").alias("price"),
            F.max("quantity").alias("quantity"),
        )
        .withColumns({"value": log1p("order_value"), "size": log("line_count")})
    )
    deviations = {name: F.round(name, 4) for name in SIGNALS}
    reasons = (
        struct(deviations[name].alias("by"), lit(text).alias("text"))
        for name, text in SIGNALS.items()
    )
    scored = _leave_one_out_z_scores(
        materialise(orders, "orders"), "customer_id", ["value", "size"]
    ).select(
        "invoice_no",
        "customer_id",
        "line_count",
        "order_value",
        F.round(
            sqrt(sum(deviation**2 for deviation in deviations.values())), 4
        ).alias("score"),
        greatest(*reasons)["text"].alias("main_reason"),
        *(
            deviation.alias(f"{name}_deviation")
            for name, deviation in deviations.items()
        ),
    )
    ranked = ordinal_rank(
        scored, [desc("score"), "invoice_no", "customer_id"], "position"
    )
    return ranked.select("position", *scored.columns)
