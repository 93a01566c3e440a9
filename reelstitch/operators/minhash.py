"""Find similar sets with MinHash LSH, without comparing every pair that shares a member."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
    xxhash64,
)

from reelstitch.operators.joins import MANY_TO_MANY, SaltedTable, lookup_join
from reelstitch.workspace import materialize

# There is one band per hash. About 99% of pairs with Jaccard similarity 0.3 share enough bands.
N_HASHES = 96
MIN_SHARED_BANDS = 2

# These bits of each MinHash value identify the member that produced it.
_TAG_MASK = 0xFFFF


def find_similar_sets(
    members: DataFrame, min_size: int, min_similarity: float
) -> DataFrame:
    """Return pairs ``set_a`` < ``set_b`` with their exact sizes and Jaccard ``overlap``.

    `members` must hold distinct (``set_id``, ``member``) rows and should be cheap to re-read.
    MinHash bands generate candidate pairs, which are then verified exactly, so no pair below
    `min_similarity` is returned. False negatives are possible, and more likely at low similarity.
    """
    signatures = materialize(
        _compute_signatures(_filter_by_group_size(members, "set_id", min_size))
    )
    colliding_bands = materialize(
        _filter_by_group_size(_explode_bands(signatures), "band", 2)
    )
    candidates = materialize(_candidates(colliding_bands, min_similarity))
    intersection_sizes = (
        SaltedTable(members.withColumnRenamed("set_id", "set_a"), ["set_a"])
        .join(candidates)
        .join(
            members.withColumnRenamed("set_id", "set_b"),
            ["set_b", "member"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .count()
    )
    jaccard = col("count") / (col("size_a") + col("size_b") - col("count"))
    scored_pairs = intersection_sizes.select(
        *candidates.columns, jaccard.alias("overlap")
    )
    return scored_pairs.filter(col("overlap") >= min_similarity)


def _filter_by_group_size(df: DataFrame, key: str, min_size: int) -> DataFrame:
    eligible_groups = df.groupBy(key).count().filter(col("count") >= min_size)
    return lookup_join(df, materialize(eligible_groups.select(key)), [key], "left_semi")


def _compute_signatures(members: DataFrame) -> DataFrame:
    min_hashes = ", ".join(
        f"min(xxhash64({n}, member) & ~{_TAG_MASK} | tag)" for n in range(N_HASHES)
    )
    tagged = members.withColumn("tag", xxhash64("member").bitwiseAND(_TAG_MASK))
    return tagged.groupBy("set_id").agg(
        count("*").alias("size"), expr(f"array({min_hashes})").alias("signature")
    )


def _explode_bands(signatures: DataFrame) -> DataFrame:
    """Return one row per set and band, where a band hashes two adjacent signature entries."""
    entries = signatures.select("*", posexplode("signature").alias("place", "entry"))
    entry = col("entry")
    next_entry = col("signature")[(col("place") + 1) % N_HASHES]
    # Require two distinct members per band, so one member common to all sets yields no candidates.
    informative = entries.filter(
        entry.bitwiseXOR(next_entry).bitwiseAND(_TAG_MASK) != 0
    )
    return informative.select(
        "set_id", "size", xxhash64(entry, next_entry).alias("band")
    )


def _candidates(bands: DataFrame, min_similarity: float) -> DataFrame:
    size_a, size_b = col("size_a"), col("size_b")
    return (
        SaltedTable(bands.toDF("set_a", "size_a", "band"), ["band"], MANY_TO_MANY)
        .join(bands.toDF("set_b", "size_b", "band"))
        .filter(col("set_a") < col("set_b"))
        .filter(least(size_a, size_b) >= min_similarity * greatest(size_a, size_b))
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .count()
        .filter(col("count") >= MIN_SHARED_BANDS)
        .drop("count")
    )
