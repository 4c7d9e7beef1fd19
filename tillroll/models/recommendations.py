"""Product recommendations for registered customers, using matrix factorisation of their purchase history."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
)

from tillroll.functions.times import MINUTES_PER_DAY, minute_number
from tillroll.models.fitting import Backtest, max_time_index, measure
from tillroll.models.top_scores import top_unpurchased_codes
from tillroll.operators.cleaning import account, merchandise
from tillroll.operators.frames import top_per_group, with_group_summary
from tillroll.operators.ordered import ordinal_rank
from tillroll.operators.spreading import repartition_by_purchase
from tillroll.schema import PURCHASE_KEYS
from tillroll.workspace import run_concurrently, materialise


def _recommend_with_als(
    purchases: DataFrame, popularity: DataFrame, n: int, factors: int
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, using implicit-feedback ALS trained on all purchases."""
    customers = materialise(
        ordinal_rank(
            purchases.select("customer_id").distinct(), ["customer_id"], "number"
        ),
        "buyers",
    )
    if customers.isEmpty():
        return purchases.select(
            "customer_id",
            lit(1).alias("position"),
            "stock_code",
            lit(0.0).alias("score"),
        )
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=factors, implicitPrefs=True, alpha=2.0, regParam=0.1, maxIter=8, seed=0
    )
    als = als.setUserCol("number").setItemCol("rank").setNumBlocks(num_blocks)
    interactions = purchases.join(customers, "customer_id").join(
        popularity, "stock_code"
    )
    interactions = materialise(
        interactions.selectExpr("int(number) AS number", "int(rank) AS rank"),
        "purchases",
    )
    model = als.fit(interactions.withColumn("rating", lit(1)))
    purchased_items = interactions.groupBy("number").agg(
        collect_list("rank").alias("owned")
    )
    user_factors = model.userFactors.toDF("number", "vector").join(
        purchased_items, "number"
    )
    item_factors = model.itemFactors.toDF("rank", "vector").join(popularity, "rank")
    recommendations = top_unpurchased_codes(user_factors, item_factors, n).join(
        customers, "number"
    )
    return materialise(
        recommendations.select(
            "customer_id", "position", "stock_code", col("score").cast("double")
        ),
        "offers",
    )


def _recommend_by_popularity(
    purchases: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` most popular products that each customer has not purchased.

    For a customer with k purchased products, these are within the top k + n. If only j of those were
    purchased, checking the top j + n is enough, which for most customers is barely more than n.
    """
    with_counts = with_group_summary(
        purchases, purchases.groupBy("customer_id").count(), ["customer_id"]
    )
    num_excluded = count_if(col("rank") <= col("count") + n)
    search_depths = (
        with_counts.join(popularity, "stock_code")
        .groupBy("customer_id")
        .agg((num_excluded + n).alias("depth"))
    )
    candidate_ranks = search_depths.select(
        "customer_id", explode(sequence(lit(1), "depth")).alias("rank")
    )
    unpurchased = candidate_ranks.join(popularity, "rank").join(
        purchases, PURCHASE_KEYS, "left_anti"
    )
    return materialise(
        top_per_group(unpurchased, ["customer_id"], ["rank"], n).select(*PURCHASE_KEYS),
        "most_popular",
    )


def _hit_rates(
    recs_by_method: dict[str, DataFrame], test_purchases: DataFrame
) -> DataFrame:
    """Compute each method's hit rate: the share of customers in ``test_purchases`` who bought a recommended product."""
    for method, recs in recs_by_method.items():
        test_purchases = test_purchases.join(
            recs.select(*PURCHASE_KEYS, lit(1).alias(method)), PURCHASE_KEYS, "left"
        )
    customer_hits = test_purchases.groupBy("customer_id").agg(
        *(F.max(method).alias(method) for method in recs_by_method)
    )
    return measure(
        customer_hits,
        {
            ("hit_rate", method): try_divide(count(method), count("*"))
            for method in recs_by_method
        },
    )


def product_recommendations(
    sales: DataFrame,
    charge_codes: DataFrame,
    n: int = 10,
    test_days: int = 90,
    factors: int = 24,
) -> Backtest:
    """Recommend ``n`` unpurchased products per customer, holding out the last ``test_days`` for evaluation.

    The score is the dot product of customer and product vectors with ``factors`` latent factors. Every product
    purchased in the training period is a candidate. The baseline ranks by popularity.
    """
    lines = materialise(
        sales.select(
            account(), "invoice_no", "stock_code", minute_number().alias("minute")
        ),
        "lines",
    )
    is_train = (
        col("minute") <= max_time_index(lines, "minute") - test_days * MINUTES_PER_DAY
    )
    first_purchases = repartition_by_purchase(
        merchandise(lines.filter("customer_id IS NOT NULL"), charge_codes)
    ).groupBy(*PURCHASE_KEYS)
    first_purchases = materialise(
        first_purchases.agg(F.min("minute").alias("minute")), "first_purchases"
    )
    train_purchases = first_purchases.filter(is_train).select(*PURCHASE_KEYS)
    popularity = ordinal_rank(
        train_purchases.groupBy("stock_code").count(), [desc("count"), "stock_code"]
    )
    popularity = materialise(popularity.drop("count"), "popularity")
    als_recs, popularity_recs = run_concurrently(
        sales.sparkSession,
        lambda: _recommend_with_als(train_purchases, popularity, n, factors),
        lambda: _recommend_by_popularity(train_purchases, popularity, n),
    )
    test_purchases = first_purchases.filter(~is_train).join(
        train_purchases.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    return Backtest(
        als_recs,
        _hit_rates(
            {"model": als_recs, "most_popular": popularity_recs}, test_purchases
        ),
    )
