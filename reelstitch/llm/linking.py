"""Connected components over candidate groups, without all-pairs comparison within a group.

Only the components are needed, so members already connected by a path are not compared. Each pass
compares a few pivots per group with the members of other components, merges confirmed matches and
drops the pivots. A group is resolved once its remaining members are in one component. Only a few
pivots are ever drawn from its largest component, so a cluster of n near-duplicates costs O(n)
comparisons, while every edge that could change the components is still checked.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelstitch.llm.corpus import checkpoint
from reelstitch.operators.graph import connected_components
from reelstitch.operators.joins import lookup_join
from reelstitch.session import get_shuffle_partitions
from reelstitch.workspace import release

PairPredicate = Callable[[Column, Column], Column]

INITIAL_PIVOTS = 8
PIVOT_GROWTH = 1024

# Groups are salted with about this many members per salt. Pivots are replicated to every salt.
MEMBERS_PER_SALT = 256


def _accept_any_pair(_left: Column, _right: Column) -> Column:
    return lit(True)


class Linker:
    """Incrementally build connected components over `contents` (``node``, ``content``).

    `is_match` compares two contents to decide whether their nodes are linked. Candidates are passed
    as group members (``group``, ``node``, ``traits``). A cheap prefilter on the features in
    ``traits`` can reject a pair before the full comparison.
    """

    def __init__(self, contents: DataFrame, is_match: PairPredicate):
        self._contents = contents
        self._confirm = is_match
        # Root nodes, whose id equals their component id, are omitted.
        self._labels: DataFrame | None = None

    def labelled(self, nodes: DataFrame) -> DataFrame:
        """Add the ``component`` of each ``node``."""
        if self._labels is None:
            return nodes.withColumn("component", col("node"))
        joined = nodes.join(self._labels, "node", "left")
        return joined.withColumn("component", coalesce("component", "node"))

    def unsettled(self, members: DataFrame, n_pivots: int = 0) -> DataFrame:
        """Return the members of groups that span multiple components, with an ``is_pivot`` flag.

        A group's pivots are its smallest node id, about `n_pivots` nodes sampled from outside its
        largest component, and a few from inside it.
        """
        labelled = self.labelled(members.select("group", "node", "traits"))
        if self._labels is None:
            component_stats = labelled.withColumns(
                {"size": lit(1), "least": col("node")}
            )
        else:
            component_stats = labelled.groupBy("group", "component").agg(
                count("*").alias("size"), F.min("node").alias("least")
            )
        max_salts = lit(get_shuffle_partitions(members.sparkSession))
        group_stats = component_stats.groupBy("group").agg(
            F.min("least").alias("least"),
            F.max(struct("size", "component")).alias("largest"),
            (F.sum("size") - F.max("size")).alias("n_outside"),
            least(ceil(F.sum("size") / MEMBERS_PER_SALT), max_salts).alias("n_lanes"),
        )
        is_outside = col("component") != col("largest.component")
        inside_rate = min(n_pivots, INITIAL_PIVOTS) / col("largest.size")
        sample_rate = when(is_outside, n_pivots / col("n_outside")).otherwise(
            inside_rate
        )
        is_pivot = (col("node") == col("least")) | (
            F.hash("node") / 2**32 + 0.5 < sample_rate
        )
        unresolved = lookup_join(
            labelled, group_stats.filter(col("n_outside") > 0), ["group"], "inner"
        )
        return unresolved.select(
            *labelled.columns, "n_lanes", is_pivot.alias("is_pivot")
        )

    def settle(self, members: DataFrame, prefilter: PairPredicate) -> None:
        """Run passes with a growing number of pivots until every group is resolved."""
        n_pivots = INITIAL_PIVOTS
        unresolved = checkpoint(self.unsettled(members, n_pivots))
        while not unresolved.isEmpty():
            remaining = self.compare(unresolved, prefilter)
            n_pivots *= PIVOT_GROWTH
            unresolved = checkpoint(self.unsettled(remaining, n_pivots), unresolved)
        release(unresolved)

    def close(self) -> None:
        """Release the checkpointed labels. Call only when no `labelled` result is still needed."""
        if self._labels is not None:
            release(self._labels)

    def compare(
        self, unresolved: DataFrame, prefilter: PairPredicate = _accept_any_pair
    ) -> DataFrame:
        """Run one pass over checkpointed `unsettled` output and return the non-pivot members."""

        def add_salt(members: DataFrame, name: str, salt: Column) -> DataFrame:
            return members.select("group", salt.alias("lane"), struct("*").alias(name))

        def alias_contents(name: str) -> DataFrame:
            return self._contents.toDF(name, f"{name}_content")

        pivot, other = col("pivot"), col("other")
        all_salts = explode(sequence(lit(0), col("n_lanes") - 1))
        node_salt = pmod(xxhash64("node"), col("n_lanes"))
        pairs = (
            add_salt(unresolved.filter("is_pivot"), "pivot", all_salts)
            .join(add_salt(unresolved, "other", node_salt), ["group", "lane"])
            .filter(pivot["component"] != other["component"])
            .filter(~other["is_pivot"] | (pivot["node"] < other["node"]))
            .filter(prefilter(pivot["traits"], other["traits"]))
            .select(
                pivot["node"].alias("left"),
                other["node"].alias("right"),
                pivot["component"].alias("node"),
                other["component"].alias("neighbour"),
            )
            .distinct()
        )
        joined = pairs.join(alias_contents("right"), "right").join(
            alias_contents("left"), "left"
        )
        matches = joined.filter(
            self._confirm(col("left_content"), col("right_content"))
        )
        edges = checkpoint(matches.select("node", "neighbour"))
        if not edges.isEmpty():
            self._merge(edges)
        release(edges)
        return unresolved.filter(~col("is_pivot"))

    def _merge(self, edges: DataFrame) -> None:
        merges = connected_components(edges)
        labels = merges.filter(col("node") != col("component"))
        to_release = [merges]
        if self._labels is not None:
            label_mapping = merges.select("node", "component").toDF(
                "component", "merged"
            )
            relabelled = self._labels.join(label_mapping, "component", "left")
            relabelled = relabelled.select(
                "node", coalesce("merged", "component").alias("component")
            )
            labels = labels.unionByName(relabelled)
            to_release = [merges, self._labels]
        self._labels = checkpoint(labels, *to_release)
