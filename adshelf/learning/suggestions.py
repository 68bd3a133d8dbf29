"""Recommend products that have not yet been viewed for an advertiser.

Label propagation on the bipartite graph of advertisers and shared products assigns advertisers to communities.
Candidates are ranked by how many advertisers in the community carry them, falling back to the most viewed products
overall. Products are ranked once per community rather than per advertiser, so the job scales linearly with the data.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    log1p,
    struct,
    when,
)

from adshelf.learning.scorecard import Scorecard
from adshelf.operators.joins import skew_safe_join
from adshelf.operators.logs import filter_active, filter_valid_rows
from adshelf.operators.ranking import (
    top_k_products,
    find_first_free_positions,
    add_row_numbers,
)
from adshelf.schemas import ADVERTISER_PRODUCT, LIST_LENGTH
from adshelf.sources.scratch import materialize

_GLOBAL_POOL = "everyone"


def suggest_products(
    views: DataFrame,
    active: DataFrame | None,
    test_start: date,
    test_end: date,
    k: int = LIST_LENGTH,
    iterations: int = 2,
) -> tuple[DataFrame, Scorecard]:
    """Suggest ``k`` products per advertiser from views before ``test_start``, and count hits through ``test_end``.

    The baseline suggests the most viewed products overall that have no training views for the advertiser.
    """
    is_training = col("date") < test_start
    view_counts = (
        filter_valid_rows(views)
        .filter(col("date") <= test_end)
        .groupBy(*ADVERTISER_PRODUCT)
        .agg(count_if(is_training).alias("views"))
    )
    view_counts = materialize(filter_active(view_counts, active))
    train_pairs = view_counts.filter(col("views") > 0)
    test_pairs = view_counts.filter(col("views") == 0)

    candidates = materialize(
        _top_unseen_products(train_pairs, find_communities(train_pairs, iterations), k)
    )
    scores = candidates.groupBy(*ADVERTISER_PRODUCT).agg(F.max("score").alias("score"))
    suggestions = top_k_products(scores, ["advertiser_id"], col("score"), k)
    baseline = candidates.filter(col("pool") == _GLOBAL_POOL)
    hits = [
        df.join(test_pairs, ADVERTISER_PRODUCT, "left_semi").count()
        for df in (suggestions, baseline)
    ]
    return suggestions.select(
        "advertiser_id", "rank", "product_id", "score"
    ), Scorecard("hits", *hits)


def find_communities(pairs: DataFrame, iterations: int) -> DataFrame:
    """Return the ``community`` of each advertiser that shares a product, given distinct advertiser-product pairs.

    Each iteration assigns every product the most common community among its advertisers, then every advertiser the
    most common one among its shared products. Votes are not weighted by views, or one large advertiser would dominate.
    """
    shared_products = pairs.groupBy("product_id").count().filter(col("count") > 1)
    edges = materialize(
        skew_safe_join(pairs, shared_products, ["product_id"], "left_semi")
    )
    advertisers = edges.select(
        "advertiser_id", col("advertiser_id").alias("community")
    ).distinct()
    for _ in range(iterations):
        products = _assign_majority_community(
            skew_safe_join(edges, advertisers, ["advertiser_id"]), "product_id"
        )
        advertisers = _assign_majority_community(
            skew_safe_join(edges, products, ["product_id"]), "advertiser_id"
        )
    return advertisers


def _assign_majority_community(votes: DataFrame, key: str) -> DataFrame:
    vote_counts = votes.groupBy(key, "community").agg(
        (-count("*")).alias("minus_votes")
    )
    return vote_counts.groupBy(key).agg(
        F.min(struct("minus_votes", "community"))["community"].alias("community")
    )


def _top_unseen_products(pairs: DataFrame, communities: DataFrame, k: int) -> DataFrame:
    """Return each advertiser's top ``k`` unseen products from every ``pool`` it belongs to."""
    community_pools = communities.select(
        "advertiser_id", concat(lit("community "), "community").alias("pool")
    )
    global_pool = pairs.select(
        "advertiser_id", lit(_GLOBAL_POOL).alias("pool")
    ).distinct()
    members = materialize(community_pools.unionByName(global_pool))
    pool_pairs = skew_safe_join(pairs, members, ["advertiser_id"])

    # Views contribute less than 1, so they only break ties within a community and every global score is below 1.
    n_advertisers = when(col("pool") == _GLOBAL_POOL, 0).otherwise(count("*"))
    score = (n_advertisers + log1p(F.sum("views")) / 100).alias("score")
    ranking = add_row_numbers(
        pool_pairs.groupBy("pool", "product_id").agg(score),
        [desc("score"), "product_id"],
        ["pool"],
    )

    free_positions = find_first_free_positions(
        members, skew_safe_join(pool_pairs, ranking, ["pool", "product_id"]), k
    )
    return skew_safe_join(free_positions, ranking, ["pool", "position"]).select(
        *ADVERTISER_PRODUCT, "pool", "score"
    )
