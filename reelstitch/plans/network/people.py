"""Analyse the collaboration graph of directors and actors linked by shared films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, size

from reelstitch.operators.cooccurrence import (
    count_cooccurring_items,
    find_frequent_pairs,
)
from reelstitch.operators.graph import compute_shortest_distances, page_rank
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import credited_people
from reelstitch.session import run_concurrently
from reelstitch.workspace import materialize

MIN_SHARED_FILMS = 2
PAGERANK_ITERATIONS = 20
DAMPING = 0.85


def _build_film_memberships(films: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per film (``group``) and director or actor (``item``).

    `extra_cols` may include ``size``, the film's number of distinct directors and actors.
    """
    with_cast = films.withColumn("cast", credited_people("director", "starring"))
    with_size = with_cast.withColumn("size", size("cast").cast("bigint"))
    return materialize(
        with_size.select(
            explode("cast").alias("item"), col("kaggle_id").alias("group"), *extra_cols
        )
    )


def find_repeat_collaborations(films: DataFrame) -> DataFrame:
    """Find pairs of people who share several films, with the first and last release dates."""
    pairs = find_frequent_pairs(
        _build_film_memberships(films, "release_date"),
        MIN_SHARED_FILMS,
        span="release_date",
    )
    return pairs.select("item_a", "item_b", "n_shared", "first", "last").toDF(
        "person_a", "person_b", "n_films", "first_release", "last_release"
    )


def compute_people_pagerank(films: DataFrame) -> DataFrame:
    """Compute the collaborator count and PageRank of everyone with at least one collaborator."""
    memberships = _build_film_memberships(films, "size").filter(col("size") > 1)
    collaborator_counts, scores = run_concurrently(
        films.sparkSession,
        lambda: count_cooccurring_items(memberships),
        lambda: page_rank(memberships, PAGERANK_ITERATIONS, DAMPING),
    )
    return collaborator_counts.join(scores, "item").withColumnRenamed("item", "person")


def compute_degrees_of_separation(films: DataFrame) -> DataFrame:
    """Compute each person's film count and shortest distance from the most credited person.

    The distance is null for people who are unreachable.
    """
    memberships = _build_film_memberships(films)
    film_counts = memberships.groupBy("item").agg(count("*").alias("n_films"))
    start_nodes = [
        row.item for row in film_counts.orderBy(desc("n_films"), "item").take(1)
    ]
    distances = compute_shortest_distances(
        memberships, is_start=col("item").isin(start_nodes)
    )
    return film_counts.join(distances, "item", "left").withColumnRenamed(
        "item", "person"
    )


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find directors and actors who work together repeatedly."""
    return find_repeat_collaborations(read_films(spark, data_dir))


def people_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score directors and actors by PageRank centrality; scores sum to 1."""
    return compute_people_pagerank(read_films(spark, data_dir))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degrees of separation between the most credited person and everyone else."""
    return compute_degrees_of_separation(read_films(spark, data_dir))
