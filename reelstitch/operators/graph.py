"""Iterative graph algorithms built on joins and aggregations, checkpointed to shared storage.

When items are connected through shared groups, the algorithms traverse the (``item``, ``group``)
memberships. A group of n items then takes n rows instead of n * n edges.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelstitch.operators.joins import SaltedTable, hint_hash_join_if_small, lookup_join
from reelstitch.workspace import materialize, release, materialize_and_release

ITERATIONS_PER_CHECKPOINT = 5
LEVELS_PER_CHECKPOINT = 32


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in a column with its ``component`` label, if it has one."""
    joined = lookup_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum of each node and its neighbours, by hash (by value if `seed` is 0)."""

    def sort_key(node: Column) -> Column:
        return struct(xxhash64(lit(seed), node) if seed else lit(0), node.alias("node"))

    endpoints = col("node"), col("neighbour")
    min_key = least(*map(sort_key, endpoints))
    candidates = edges.select(
        explode(array(*endpoints)).alias("node"), min_key.alias("least")
    )
    return candidates.groupBy("node").agg(F.min("least")["node"].alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``node``, ``neighbour``) with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    neighbour with the smallest hash, which shrinks even a long chain by a constant factor, so the
    number of iterations is logarithmic in the graph size. Fully contracted components drop out.
    The first iteration orders by value, which resolves any star centred on its smallest node in
    one step. The result is materialized.
    """
    mappings, to_release = [], []
    for seed in count():
        mapping = materialize(_find_min_neighbours(edges, seed))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping), "neighbour", mapping
        )
        remaining_edges = contracted.filter(col("node") != col("neighbour")).distinct()
        edges = materialize_and_release(remaining_edges, *to_release)
        to_release = [edges]
        if edges.isEmpty():
            break
    release(edges)
    labels = reduce(
        lambda acc, df: _relabel_nodes(df, "component", acc), reversed(mappings)
    )
    return labels if len(mappings) == 1 else materialize_and_release(labels, *mappings)


def page_rank(memberships: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each item's PageRank ``score``, weighting edges by the number of shared groups.

    `memberships` must include each group's ``size`` (at least 2) and should be cheap to re-read.
    In each iteration, items contribute a share of their score to each of their groups and receive
    the group totals. A synthetic group per item cancels out the item's contribution to itself.
    """
    unique_id = monotonically_increasing_id()
    items = memberships.groupBy("item").agg(
        F.count("*").alias("n_groups"), F.sum(col("size") - 1).alias("tie_weight")
    )
    items = materialize(items.withColumn("node", unique_id))
    groups = materialize(
        memberships.select("group").distinct().withColumn("pool", unique_id)
    )
    out_weight = (1 / col("tie_weight")).alias("pays")
    indexed_memberships = memberships.join(items, "item").join(groups, "group")
    links = materialize(
        indexed_memberships.select(
            "node", "pool", out_weight, lit(1).alias("draws")
        ).union(items.select("node", bitwise_not("node"), out_weight, -col("n_groups")))
    )
    by_node = SaltedTable(links.drop("draws"), ["node"])
    by_group = SaltedTable(links.drop("pays"), ["pool"])

    uniform_score = 1 / max(items.count(), 1)
    n_links = links.count()
    total = F.sum(col("score") * col("pays")).alias("total")
    incoming_score = F.sum(col("total") * col("draws"))
    score = ((1 - damping) * uniform_score + damping * incoming_score).alias("score")
    scores = checkpoint = items.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        totals = (
            by_node.join(hint_hash_join_if_small(scores, n_links))
            .groupBy("pool")
            .agg(total)
        )
        scores = (
            by_group.join(hint_hash_join_if_small(totals, n_links))
            .groupBy("node")
            .agg(score)
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint = materialize_and_release(scores, checkpoint)
    item_scores = items.join(scores, "node").select("item", "score")
    return materialize_and_release(item_scores, checkpoint, links, groups, items)


def compute_shortest_distances(memberships: DataFrame, is_start: Column) -> DataFrame:
    """Compute each reachable item's shortest ``distance`` from the start, in shared-group hops.

    `memberships` should be cheap to re-read. Each breadth-first search step writes only its
    frontier. Any visited neighbour of a frontier is in that frontier or the previous one, so no
    full visited set is needed.
    """
    frontier = materialize(memberships.filter(is_start).select("item").distinct())
    previous, levels = frontier, []
    for distance in count():
        levels.append(frontier.withColumn("distance", lit(distance)))
        if len(levels) == LEVELS_PER_CHECKPOINT:
            levels = [
                materialize_and_release(reduce(DataFrame.union, levels), levels[0])
            ]
        groups = (
            memberships.join(frontier, "item", "left_semi").select("group").distinct()
        )
        neighbours = (
            lookup_join(memberships, groups, ["group"], "left_semi")
            .select("item")
            .distinct()
        )
        frontier, previous = (
            materialize(neighbours.join(frontier.union(previous), "item", "left_anti")),
            frontier,
        )
        if frontier.isEmpty():
            break
    release(frontier)
    return reduce(DataFrame.union, levels)
