"""Find advertisers with similar catalogues without an all-pairs comparison.

Identical catalogues are deduplicated first. Two distinct catalogues become a candidate pair if they pass both filters:

- MinHash LSH (Broder, 1997): they share a band of MinHash values. The false negative rate is 1 in 10,000 at the
  threshold and far lower for more similar pairs. This prunes large groups of catalogues with only common products.
- Prefix filtering (Bayardo, Ma and Srikant, 2007): with products ordered by ascending frequency, their prefixes
  overlap. This has no false negatives. It prunes pairs of small catalogues that share a single popular product.

Every candidate is verified with an exact count, so there are no false positives. Whether a pair is found depends only
on its two catalogues, not on the total number of catalogues.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from adshelf.operators.joins import skew_safe_join
from adshelf.operators.logs import filter_valid_rows
from adshelf.operators.ranking import exclusive_cumsum
from adshelf.schemas import ADVERTISER_PRODUCT
from adshelf.sources.scratch import materialize

# Relax filter thresholds by this factor so floating-point error can add candidates but never drop a valid pair.
_SLACK = 1 - 1e-9

_MISS_CHANCE = 1e-4
_PRODUCTS_PER_PART = 10_000


def find_similar_advertisers(
    views: DataFrame, min_jaccard: float = 0.5, block_size: int = 1000
) -> DataFrame:
    """Return advertiser pairs whose viewed products have a Jaccard similarity of at least ``min_jaccard``.

    All pairs of advertisers with identical catalogues are included. These groups, like large buckets, are split into
    blocks of about ``block_size`` members to distribute the work across tasks.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}"
        )
    pairs = materialize(filter_valid_rows(views).select(*ADVERTISER_PRODUCT).distinct())
    owners = materialize(_assign_catalogue_ids(pairs, block_size))
    catalogues = owners.filter(col("advertiser_id") == col("catalogue"))
    sizes = catalogues.select("catalogue", "size")
    catalogue_products = skew_safe_join(
        pairs.toDF("catalogue", "product_id"), sizes, ["catalogue"]
    )

    similar_pairs = _verify(
        _candidates(_keys(catalogue_products, min_jaccard), min_jaccard, block_size),
        pairs,
    )
    similar_pairs = similar_pairs.filter(col("jaccard") >= min_jaccard)
    identical_pairs = catalogues.filter(col("n_owners") > 1).select(
        "catalogue", "catalogue", "size", lit(1.0)
    )
    matches = similar_pairs.unionByName(identical_pairs.toDF(*similar_pairs.columns))

    small_owner = col("small_owner")
    large_owner = col("large_owner")
    return (
        _expand_to_owners(_expand_to_owners(matches, "small", owners), "large", owners)
        .filter((col("small") != col("large")) | (small_owner < large_owner))
        .select(
            least(small_owner, large_owner).alias("advertiser_a"),
            greatest(small_owner, large_owner).alias("advertiser_b"),
            "n_shared",
            "jaccard",
        )
    )


def _assign_catalogue_ids(pairs: DataFrame, block_size: int) -> DataFrame:
    """Set each advertiser's ``catalogue`` to the lowest advertiser ID with the same 128-bit catalogue fingerprint."""
    hash_halves = [bit_xor(xxhash64(lit(seed), "product_id")) for seed in (1, 2)]
    fingerprints = pairs.groupBy("advertiser_id").agg(
        count("*").alias("size"),
        concat_ws(":", count("*"), *hash_halves).alias("fingerprint"),
    )
    catalogues = fingerprints.groupBy("fingerprint").agg(
        F.min("advertiser_id").alias("catalogue"), count("*").alias("n_owners")
    )
    block = pmod(xxhash64("advertiser_id"), ceil(col("n_owners") / block_size))
    return (
        skew_safe_join(fingerprints, catalogues, ["fingerprint"])
        .withColumn("block", block)
        .drop("fingerprint")
    )


def _keys(catalogue_products: DataFrame, min_jaccard: float) -> DataFrame:
    """Build a blocking ``key`` for each (pivot, band) of a catalogue, using only bands shared with another one."""
    pivots = materialize(_prefix_filter_pivots(catalogue_products, min_jaccard))
    eligible = skew_safe_join(
        catalogue_products,
        pivots.select("catalogue").distinct(),
        ["catalogue"],
        "left_semi",
    )
    bands = materialize(_min_hash_bands(eligible, min_jaccard))
    shared_bands = skew_safe_join(
        bands,
        bands.groupBy("key").count().filter(col("count") > 1),
        ["key"],
        "left_semi",
    )
    return materialize(
        skew_safe_join(pivots, shared_bands, ["catalogue"]).withColumn(
            "key", xxhash64("key", "pivot")
        )
    )


def _prefix_filter_pivots(
    catalogue_products: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return each catalogue's prefix: the products that could be the rarest one shared with a similar catalogue.

    Each product is represented by a ``pivot``, the minimum hash of its sellers, so the many products shared by two
    near-duplicate catalogues collapse into one row. ``room`` is the upper bound on the overlap if no rarer product is
    shared. It is computed from a histogram of product frequencies to avoid sorting each catalogue.
    """
    seller_aggs = count("*").alias("sellers"), F.min(xxhash64("catalogue")).alias(
        "pivot"
    )
    with_frequency = materialize(
        skew_safe_join(
            catalogue_products,
            catalogue_products.groupBy("product_id").agg(*seller_aggs),
            ["product_id"],
        )
    )
    overlap_bounds = (
        with_frequency.groupBy("catalogue", "size", "sellers")
        .count()
        .withColumn(
            "room", col("size") - exclusive_cumsum("count", ["catalogue"], ["sellers"])
        )
        .filter(
            (col("sellers") > 1) & (col("room") >= col("size") * min_jaccard * _SLACK)
        )
        .select("catalogue", "sellers", "room")
    )
    prefixes = skew_safe_join(with_frequency, overlap_bounds, ["catalogue", "sellers"])
    return prefixes.groupBy("catalogue", "pivot").agg(F.max("room").alias("room"))


def _min_hash_bands(catalogue_products: DataFrame, min_jaccard: float) -> DataFrame:
    """Compute MinHash band keys per catalogue. Similar catalogues share at least one with high probability."""
    hashes_per_band = math.ceil(8 * min_jaccard)
    collision_probability = min_jaccard**hashes_per_band * _SLACK
    n_bands = math.ceil(math.log(_MISS_CHANCE) / math.log1p(-collision_probability))
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "product_id"))
        for seed in range(hashes_per_band)
    ]
    # Repartition by catalogue (salted for very large ones) before exploding, so the per-band rows are not shuffled.
    salt = pmod(xxhash64("product_id"), ceil(col("size") / _PRODUCTS_PER_PART))
    return (
        catalogue_products.repartition("catalogue", salt)
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("catalogue", "size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .select("key", "catalogue", "size")
    )


def _candidates(keys: DataFrame, min_jaccard: float, block_size: int) -> DataFrame:
    """Return (``small``, ``large``) catalogue pairs that share a blocking key, with their total size as ``sizes``."""
    # The smaller catalogue of a pair must share a larger fraction of its products, so its prefix is shorter.
    can_be_small = col("room") >= _min_overlap(2 * col("size"), min_jaccard)
    buckets = keys.groupBy("key").agg(
        count_if(can_be_small).alias("n_small"), count("*").alias("n_large")
    )
    members = skew_safe_join(
        keys, buckets.filter((col("n_small") > 0) & (col("n_large") > 1)), ["key"]
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_block = pmod(xxhash64("catalogue"), ceil(col(f"n_{side}") / block_size))
        other_block = explode(
            sequence(lit(0), ceil(col(f"n_{other_side}") / block_size) - 1)
        )
        blocked = df.select("key", "catalogue", "size", "room", own_block, other_block)
        return blocked.toDF(
            "key",
            side,
            f"{side}_size",
            f"{side}_room",
            f"{side}_block",
            f"{other_side}_block",
        )

    small_size = col("small_size")
    large_size = col("large_size")
    return (
        assign_blocks(members, "large", "small")
        .join(
            assign_blocks(members.filter(can_be_small), "small", "large"),
            ["key", "small_block", "large_block"],
        )
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small") < col("large")))
        )
        .filter(
            least("small_room", "large_room")
            >= _min_overlap(small_size + large_size, min_jaccard)
        )
        .select("small", "large", (small_size + large_size).alias("sizes"))
        .distinct()
    )


def _min_overlap(total_size: Column, min_jaccard: float) -> Column:
    """Return the overlap two catalogues need to reach ``min_jaccard``, given the sum of their sizes."""
    return total_size * (min_jaccard / (1 + min_jaccard) * _SLACK)


def _verify(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute exact overlap and Jaccard similarity by looking up the small catalogue's products in the large one."""
    lookups = skew_safe_join(pairs.toDF("small", "product_id"), candidates, ["small"])
    shared_products = skew_safe_join(
        lookups, pairs.toDF("large", "product_id"), ["large", "product_id"], "left_semi"
    )
    return (
        shared_products.groupBy("small", "large", "sizes")
        .agg(count("*").alias("n_shared"))
        .withColumn("jaccard", col("n_shared") / (col("sizes") - col("n_shared")))
        .drop("sizes")
    )


def _expand_to_owners(matches: DataFrame, side: str, owners: DataFrame) -> DataFrame:
    """Expand each match to one row per advertiser that owns the catalogue on the given ``side``."""
    members = owners.select(
        col("catalogue").alias(side),
        "block",
        col("advertiser_id").alias(f"{side}_owner"),
    )
    matches_by_block = skew_safe_join(
        matches, members.select(side, "block").distinct(), [side]
    )
    return skew_safe_join(matches_by_block, members, [side, "block"]).drop("block")
