"""Connected components and PageRank on undirected graphs, implemented as iterative joins and aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from tillroll.workspace import materialise

# Number of PageRank iterations chained into one Spark job before the scores are materialised.
_STEPS_PER_JOB = 13


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)",
        *edges.columns[2:]
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("least")
    )
    # Spark splits a high-degree node's skewed partition only if the other join side has its own shuffle.
    return edges.join(min_neighbours.hint("rebalance"), "node")


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run large-star then small-star: reconnect each node's larger, then smaller, neighbours to its minimum one."""
    large_star = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        "neighbour > node"
    )
    large_star = large_star.selectExpr(
        "neighbour AS node", "least AS neighbour"
    ).distinct()
    node_expr = "IF(neighbour = least, node, neighbour) AS node"
    return (
        _with_min_neighbour(large_star)
        .selectExpr(node_expr, "least AS neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge, to a smaller node, or only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, neighbour, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points > 0 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the smallest node in their component, given a two-column edge list.

    The result has (node, component) for every node except the smallest of each component.
    This is the alternating star contraction of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): the edge count never grows, and each iteration halves the length of a chain.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("neighbour")
    )
    edges = materialise(oriented_edges.filter("node <> neighbour").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialise(_contract_stars(edges), "links")
    return edges.withColumnRenamed("neighbour", "component")


def _chebyshev_step_sizes(damping: float) -> tuple[list[float], float]:
    """Return the Chebyshev step sizes for one job and their guaranteed error reduction factor."""
    angles = (math.pi * (step + 0.5) / _STEPS_PER_JOB for step in range(_STEPS_PER_JOB))
    step_sizes = [1 / (1 + damping * math.cos(angle)) for angle in angles]
    return step_sizes, 1 / math.cosh(_STEPS_PER_JOB * math.acosh(1 / damping))


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank and return (node, partners, score).

    ``edges`` has two node columns and a weight, with each edge listed once.

    A random walk on an undirected graph has real eigenvalues. Chebyshev step sizes therefore apply, and
    reduce the initial error to ``tolerance`` in a third of the steps that plain power iteration takes.
    """
    directed_edges = _symmetrise_edges(edges.toDF("node", "neighbour", "weight"))
    nodes = directed_edges.groupBy("node").agg(
        count("*").alias("partners"), F.sum("weight").alias("strength")
    )
    nodes = materialise(nodes, "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    # Each node also gets a self-loop with a null share, which carries its own score into the next iteration.
    edge_probs = directed_edges.join(nodes, "node").selectExpr(
        "node", "neighbour", "weight / strength AS share"
    )
    transitions = materialise(
        edge_probs.unionByName(
            nodes.selectExpr("node", "node AS neighbour", "NULL AS share")
        ),
        "flows",
    )

    step_sizes, error_factor = _chebyshev_step_sizes(damping)
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for _ in range(math.ceil(math.log(tolerance) / math.log(error_factor))):
        for step_size in step_sizes:
            contribution = col("score") * coalesce(
                col("share") * (step_size * damping), lit(1 - step_size)
            )
            # The aggregation output is already partitioned by the next join key, so each iteration is one shuffle.
            scores = (
                transitions.join(scores.hint("shuffle_hash"), "node")
                .groupBy(col("neighbour").alias("node"))
                .agg(
                    (
                        F.sum(contribution) + step_size * (1 - damping) * uniform_score
                    ).alias("score")
                )
            )
        scores = materialise(scores, "scores")
    return nodes.join(scores, "node").select("node", "partners", "score")
