"""Exact item co-occurrence counts that avoid enumerating all pairs in large groups.

All operators expect distinct (``item``, ``group``) memberships that are cheap to rescan. The
large-group threshold affects only how pairs are found, not the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_min,
    array_union,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelstitch.operators.dedup import top_per_group
from reelstitch.operators.joins import MANY_TO_MANY, SaltedTable, lookup_join
from reelstitch.workspace import materialize, materialize_and_release

LARGE_GROUP = 500


def _with_group_sizes(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("group").agg(count("*").alias("n_members"))
    return lookup_join(members, sizes, ["group"], "inner")


def _self_join_by_group(df: DataFrame, columns: list[str]) -> DataFrame:
    """Self-join on ``group``, suffixing each side's `columns` with ``_a`` or ``_b``."""
    left = df.withColumnsRenamed({name: f"{name}_a" for name in columns})
    right = df.select("group", *(col(name).alias(f"{name}_b") for name in columns))
    return SaltedTable(left, ["group"], MANY_TO_MANY).join(right)


def find_frequent_pairs(
    members: DataFrame, min_shared: int, span: str | None = None
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that share at least `min_shared` groups.

    ``n_shared`` counts the shared groups; ``n_groups_a`` and ``n_groups_b`` count each item's
    groups. `span` optionally names a group-level column whose minimum and maximum over the shared
    groups are returned as ``first`` and ``last``.

    Uses prefix filtering: a pair with k shared groups must also co-occur outside the k - 1 largest
    groups of either item. Those groups, if large, are excluded from candidate generation and
    checked only for the candidate pairs generated by the remaining groups.
    """
    members = members.select(
        "item", "group", (col(span) if span else lit(0)).alias("span")
    )
    large_groups = _with_group_sizes(members).filter(col("n_members") > LARGE_GROUP)
    size_order = [desc("n_members"), "group"]
    largest_groups = top_per_group(
        large_groups, ["item"], size_order, min_shared - 1, "place"
    )
    deferred = largest_groups.groupBy("item").agg(
        sort_array(collect_list("group")).alias("held")
    )
    items = (
        members.groupBy("item")
        .agg(count("*").alias("n_groups"))
        .join(deferred, "item", "left")
    )
    items = items.filter(col("n_groups") >= min_shared)
    items = items.withColumn("held", coalesce("held", array()))
    enriched = lookup_join(members, items, ["item"], "inner")
    prefix_members = materialize(enriched.filter(~array_contains("held", col("group"))))

    pair_cols = ["item_a", "item_b", "n_groups_a", "n_groups_b"]
    agg_inputs = {"n_shared": lit(1), "first": col("span"), "last": col("span")}
    aggs = [
        agg_fn(name).alias(name)
        for agg_fn, name in zip((F.sum, F.min, F.max), agg_inputs)
    ]
    pairs = (
        _self_join_by_group(prefix_members, ["item", "n_groups", "held"])
        .filter(col("item_a") < col("item_b"))
        .withColumns(agg_inputs)
    )
    if not prefix_members.filter(size("held") > 0).isEmpty():
        deferred_union = array_union("held_a", "held_b").alias("held")
        candidates = pairs.groupBy(*pair_cols, deferred_union).agg(*aggs)
        candidates = candidates.filter(col("n_shared") + size("held") >= min_shared)
        candidates = materialize_and_release(candidates, prefix_members)
        deferred_matches = (
            candidates.select(*pair_cols, explode("held").alias("group"))
            .join(
                members.toDF("item_a", "group", "span"),
                ["item_a", "group"],
                "left_semi",
            )
            .join(members.toDF("item_b", "group", "span"), ["item_b", "group"])
            .withColumns(agg_inputs)
        )
        pairs = candidates.drop("held").unionByName(
            deferred_matches.select(*pair_cols, *agg_inputs)
        )
    frequent_pairs = (
        pairs.groupBy(pair_cols).agg(*aggs).filter(col("n_shared") >= min_shared)
    )
    return frequent_pairs if span else frequent_pairs.drop("first", "last")


def _group_equivalent_items(shared: DataFrame, members: DataFrame) -> DataFrame:
    """Map each item to the smallest item (``leader``) with equal `shared` groups and ``n_groups``."""
    digests = {name: bit_xor(xxhash64(lit(name), "group")) for name in ("high", "low")}
    signatures = shared.groupBy("item").agg(
        count("*").alias("n_shared"),
        *(digest.alias(name) for name, digest in digests.items()),
    )
    items = signatures.join(
        members.groupBy("item").agg(count("*").alias("n_groups")), "item"
    )
    items = materialize(items)
    signature_cols = ["n_groups", "n_shared", *digests]
    leaders = items.groupBy(signature_cols).agg(F.min("item").alias("leader"))
    return materialize_and_release(
        lookup_join(items, leaders, signature_cols, "inner").drop(*digests), items
    )


def find_nearest_items(
    members: DataFrame, min_shared: int, n_nearest: int
) -> DataFrame:
    """Find each ``item``'s nearest neighbours (``other``) by cosine similarity of their group sets.

    Rows also include ``rank``, ``n_shared`` and ``similarity``; ties favour the smaller item.
    Items with identical sets are compared through one representative, which is then expanded to
    only the smallest few of those items.
    """

    def top_neighbours(df: DataFrame, key: str, limit: int) -> DataFrame:
        # Same ordering as cosine similarity, but avoids square root rounding that breaks exact ties.
        score = F.pow("n_shared", 2) / col("n_other_groups")
        return top_per_group(df, [key], [desc(score), "other"], limit, "rank")

    def make_edge(src_col: str, dst_col: str) -> Column:
        return struct(col(src_col).alias("leader"), col(dst_col).alias("other"))

    shared = materialize(
        _with_group_sizes(members).filter(col("n_members") > 1).drop("n_members")
    )
    items = _group_equivalent_items(shared, members).filter(
        col("n_shared") >= min_shared
    )
    leaders = items.filter(col("item") == col("leader"))
    pairs = find_frequent_pairs(
        materialize_and_release(shared.join(leaders, "item", "left_semi"), shared),
        min_shared,
    )
    both_directions = inline(
        array(make_edge("item_a", "item_b"), make_edge("item_b", "item_a"))
    )
    edges = pairs.select(both_directions, "n_shared").union(
        leaders.select("leader", "item", "n_shared")
    )
    edges = edges.join(
        leaders.select("item", "n_groups").toDF("other", "n_other_groups"), "other"
    )

    # Each item matches itself, so keep one extra neighbour until self-matches are filtered out.
    nearest_leaders = top_neighbours(edges, "leader", n_nearest + 1).withColumnRenamed(
        "other", "via"
    )
    smallest_items = top_per_group(items, ["leader"], ["item"], n_nearest + 1, "rank")
    expanded = nearest_leaders.join(
        smallest_items.select("leader", "item").toDF("via", "other"), "via"
    )
    leader_neighbours = top_neighbours(expanded, "leader", n_nearest + 1)
    candidates = lookup_join(
        items.drop("n_shared"), leader_neighbours, ["leader"], "inner"
    )
    neighbours = top_neighbours(
        candidates.filter(col("item") != col("other")), "item", n_nearest
    )
    norm = sqrt(col("n_groups").cast("double") * col("n_other_groups"))
    similarity = (col("n_shared") / norm).alias("similarity")
    return neighbours.select("item", "rank", "other", "n_shared", similarity)


def count_cooccurring_items(members: DataFrame) -> DataFrame:
    """Count the distinct other items that share a group with each item, as ``n_partners``.

    Items in the same large groups have the same co-occurrences there, so these are counted once
    per set of large groups. Only pairs that co-occur solely in small groups are counted individually.
    """
    with_sizes = _with_group_sizes(members.select("item", "group"))
    is_large = col("n_members") > LARGE_GROUP
    large_groups = sort_array(collect_list(when(is_large, col("group")))).alias("large")
    items = materialize(with_sizes.groupBy("item").agg(large_groups))
    group_sets = items.groupBy("large").count().withColumn("group", explode("large"))
    counts_by_set = (
        _self_join_by_group(group_sets, ["large", "count"])
        .filter(col("group") == array_min(array_intersect("large_a", "large_b")))
        .groupBy(col("large_a").alias("large"))
        .agg(F.sum("count_b").alias("n_in_large"))
    )
    small_group_members = materialize(
        with_sizes.filter(~is_large).drop("n_members").join(items, "item")
    )
    counts_by_item = (
        _self_join_by_group(small_group_members, ["item", "large"])
        .filter(~arrays_overlap("large_a", "large_b"))
        .groupBy(col("item_a").alias("item"))
        .agg(count_distinct("item_b").alias("n_in_small"))
    )
    # Subtract the self-match, which is included in exactly one of the two counts.
    n_partners = zeroifnull("n_in_large") + zeroifnull("n_in_small") - 1
    counts = lookup_join(items, counts_by_set, ["large"]).join(
        counts_by_item, "item", "left"
    )
    return counts.select("item", n_partners.alias("n_partners"))
