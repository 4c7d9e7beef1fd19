"""Customer groups learned from recency, frequency and spend.

This is Lloyd's k-means, started from the centres of the rule-based segments. No step can loosen the
groups, so they end at least as tight as those segments. MLlib's KMeans takes no starting centres.
A step is one aggregation over the customers, from which only the five centres come back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    count_if,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.operators.customers import RFM_COLUMNS, customer_segments
from tillroll.workspace import materialise

METRICS = ("recency", "frequency", "monetary")
FEATURE_COLUMNS = tuple(f"log_{name}" for name in METRICS)


def _nearest_cluster(
    centroids: Sequence[Sequence[float]], stddevs: Sequence[float]
) -> Column:
    """Return the 1-based index of the row's nearest centroid, with each feature scaled by its standard deviation."""
    distances = ", ".join(
        " + ".join(
            f"pow(({col} - {mean!r}d) / {stddev!r}d, 2)"
            for col, mean, stddev in zip(FEATURE_COLUMNS, centroid, stddevs)
        )
        for centroid in centroids
    )
    return expr(
        f"CAST(array_position(array({distances}), array_min(array({distances}))) AS int)"
    )


def rfm_clusters(sales: DataFrame, convergence_threshold: float = 0.99) -> DataFrame:
    """Return every registered customer's metrics and cluster, numbered from 1 by descending average spend.

    Iteration stops once the fraction of customers whose assignment is unchanged reaches ``convergence_threshold``.
    """
    customers = customer_segments(sales).select(*RFM_COLUMNS, "segment")
    points = materialise(
        customers.withColumns(
            {col: log1p(name) for col, name in zip(FEATURE_COLUMNS, METRICS)}
        ),
        "points",
    )
    centroid = array(*(F.round(avg(col), 9) for col in FEATURE_COLUMNS)).alias("centre")
    centroids = sorted(
        row.centre for row in points.groupBy("segment").agg(centroid).collect()
    )
    if not centroids:
        return points.select(*RFM_COLUMNS, lit(1).alias("cluster"))
    stddevs = [
        stddev or 1.0
        for stddev in points.agg(
            *(F.round(stddev_pop(col), 9) for col in FEATURE_COLUMNS)
        ).first()
    ]

    assignment = lit(0)
    while True:
        nearest = _nearest_cluster(centroids, stddevs)
        aggregations = [
            centroid,
            count("*").alias("size"),
            count_if(nearest == assignment).alias("stayed"),
        ]
        cluster_stats = points.groupBy(nearest).agg(*aggregations).collect()
        if sum(row.stayed for row in cluster_stats) >= convergence_threshold * sum(
            row.size for row in cluster_stats
        ):
            break
        assignment = nearest
        centroids = sorted(row.centre for row in cluster_stats)

    avg_spend = dict(points.groupBy(assignment).avg("monetary").collect())
    clusters_by_spend = lit(
        sorted(avg_spend, key=lambda cluster_id: (-avg_spend[cluster_id], cluster_id))
    )
    return points.select(
        *RFM_COLUMNS,
        array_position(clusters_by_spend, assignment).cast("int").alias("cluster"),
    )
