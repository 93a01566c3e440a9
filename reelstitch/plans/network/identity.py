"""Entity resolution: cluster records from both sources that shared ids link to the same film."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, nullif, struct

from reelstitch.functions.cells import cell_text
from reelstitch.operators.graph import connected_components
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.records import get_cell
from reelstitch.plans.metadata.cleaning import read_metadata
from reelstitch.plans.scrape.cleaning import film_pages, read_pages
from reelstitch.workspace import materialize


def _build_cluster_members(
    df: DataFrame, source: str, position_col: str, source_key: Column
) -> DataFrame:
    """Return each row's source-specific key and a ``node`` id, its best available identifier."""

    def add_prefix(prefix: str, value: Column) -> Column:
        return concat(lit(f"{prefix} "), nullif(value.cast("string"), lit("")))

    key = add_prefix(f"{source} key", source_key)
    node = coalesce(
        add_prefix("title", col("imdb_id")),
        key,
        add_prefix(f"{source} row", col(position_col)),
    )
    return df.select(
        lit(source).alias("source_name"),
        col(position_col).alias("row_no"),
        key.alias("own_key"),
        node.alias("node"),
    )


def build_identity_clusters(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Label each film page and metadata row with its cluster's leader (first member) and size.

    Rows with the same IMDb id share a node. Only URLs and film ids that span several IMDb ids
    become edges, so the graph contains just the conflicts rather than the whole catalogue.
    """
    members = materialize(
        _build_cluster_members(
            films, "scraped", "record_pos", cell_text(get_cell("url"))
        ).union(_build_cluster_members(metadata, "metadata", "line_no", col("id")))
    )
    keyed = members.dropna(subset=["own_key"])
    shared_keys = (
        keyed.groupBy("own_key")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("last"))
        .filter(col("neighbour") != col("last"))
    )
    edges = lookup_join(keyed, shared_keys, ["own_key"], "inner").select(
        "node", "neighbour"
    )
    components = connected_components(materialize(edges.distinct()))
    assignments = lookup_join(members, components, ["node"]).select(
        "source_name", "row_no", coalesce("component", "node").alias("cluster")
    )
    assignments = materialize(assignments)
    # "metadata" sorts before "scraped", so the leader is a metadata row if the cluster has one.
    clusters = assignments.groupBy("cluster").agg(
        F.min(struct("source_name", "row_no")).alias("leader"),
        count("*").alias("cluster_size"),
    )
    return lookup_join(assignments, clusters, ["cluster"]).select(
        "source_name",
        "row_no",
        col("leader.source_name").alias("leader_source"),
        col("leader.row_no").alias("leader_no"),
        "cluster_size",
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records that are transitively linked by IMDb ids, page URLs or film ids."""
    films = film_pages(read_pages(spark, data_dir))
    return build_identity_clusters(films, read_metadata(spark, data_dir))
