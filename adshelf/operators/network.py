"""Graph algorithms over advertisers and the products they share."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from adshelf.operators.counts import count_views
from adshelf.operators.joins import salted_join, skew_safe_join
from adshelf.operators.logs import filter_valid_rows
from adshelf.schemas import ADVERTISER_PRODUCT
from adshelf.sources.scratch import materialize


def group_linked_advertisers(logs: DataFrame) -> DataFrame:
    """Group advertisers transitively connected by shared products, using the smallest advertiser id as the group id.

    A product's advertisers are connected to a single hub advertiser instead of pairwise, so the edge count grows
    linearly with the data even if all advertisers sell the same product.
    """
    pairs = materialize(filter_valid_rows(logs).select(*ADVERTISER_PRODUCT).distinct())
    hubs = pairs.groupBy("product_id").agg(
        F.min("advertiser_id").alias("hub"), F.count("*").alias("sellers")
    )
    edges = skew_safe_join(
        pairs, hubs.filter(F.col("sellers") > 1), ["product_id"]
    ).select("advertiser_id", "hub")
    components = connected_components(edges).withColumnRenamed("node", "advertiser_id")
    members = materialize(
        pairs.select("advertiser_id")
        .distinct()
        .join(components, "advertiser_id", "left")
        .withColumn("component", coalesce("component", "advertiser_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("advertiser_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_safe_join(members, groups, ["component"]).drop("component")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with a representative of its ``component``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each node is merged into the node with the
    lowest hash within two hops, and the merged nodes form the next, much smaller graph. A star graph contracts in
    one iteration, and even a long path needs only a logarithmic number of iterations.
    """
    edges = materialize(_normalize_edges(edge_list.toDF("node", "neighbour")))
    leader_mappings = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        leader_mappings.append(leaders)
        edges = materialize(
            _normalize_edges(
                _relabel(_relabel(edges, "node", leaders), "neighbour", leaders)
            )
        )
        if edges.isEmpty():
            break
    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _relabel(leader_mappings.pop(), "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.col("node"), F.col("neighbour")
    ordered = edges.filter(endpoints[0] != endpoints[1]).select(
        least(*endpoints), greatest(*endpoints)
    )
    return ordered.toDF("node", "neighbour").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    priorities = [
        struct(xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("id"))
        for col in edges.columns
    ]
    one_hop_min = symmetric_edges.groupBy("neighbour").agg(
        F.min(least(*priorities)).alias("ticket")
    )
    candidates = salted_join(symmetric_edges, one_hop_min, ["neighbour"], F.col("node"))
    return candidates.groupBy("node").agg(F.min("ticket")["id"].alias("leader"))


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without one unchanged."""
    joined = skew_safe_join(df, leaders.toDF(column, "_leader"), [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def compute_product_centrality(
    views: DataFrame,
    active: DataFrame | None = None,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank in the advertiser-product graph, with edges weighted by views.

    The graph is bipartite, so each side's scores depend only on the other side's scores from the previous iteration.
    Computing one side per iteration, ending with the products, gives the same result for half the work.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    edges = materialize(count_views(views, active, by=ADVERTISER_PRODUCT))
    n_nodes = edges.agg(
        count_distinct("advertiser_id") + count_distinct("product_id")
    ).first()[0]
    uniform_score = 1 / max(n_nodes, 1)

    src_col, dst_col = (
        ADVERTISER_PRODUCT if iterations % 2 else reversed(ADVERTISER_PRODUCT)
    )
    nodes = edges.groupBy(src_col).agg(
        F.sum("views").alias("weight"), lit(uniform_score).alias("score")
    )
    for _ in range(iterations):
        contributions = nodes.select(
            src_col, (F.col("score") / F.col("weight")).alias("per_view")
        )
        incoming_score = F.sum(F.col("per_view") * F.col("views"))
        nodes = (
            skew_safe_join(edges, contributions, [src_col])
            .groupBy(dst_col)
            .agg(
                F.sum("views").alias("weight"),
                F.count("*").alias("n_links"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        src_col, dst_col = dst_col, src_col
    return nodes.select("product_id", F.col("n_links").alias("n_advertisers"), "score")
