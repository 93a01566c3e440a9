"""Recommend the unseen films that a user is most likely to rate next.

A film belongs to up to three categories: all films, its main genre and its collection. In each, its
score is its share of the category's ratings times the user's rating count in that category, plus a
popularity prior. The "all" category uses the prior alone, and the highest score is kept.
The ranking within a category is the same for all users, so a user who has seen n of its films has
their top ten among its first n + 10. This gives exact results without a user-film cross join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from reelstitch.learning.raters import hold_out_latest
from reelstitch.operators.dedup import top_per_group
from reelstitch.operators.joins import SaltedTable, repartition_by_size, lookup_join
from reelstitch.operators.ordering import OrderedGroups, sum_following, sum_preceding
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import first_attribute_name
from reelstitch.plans.ratings.cleaning import read_ratings
from reelstitch.workspace import materialize

N_RECOMMENDATIONS = 10
FILMS_PER_PAGE = 16

# Smooth each user's preferences with this many pseudo-ratings, distributed by global popularity.
PREFERENCE_PRIOR = 5

_ALL_FILMS = "all"


def _categorize_films(films: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each film's categories (``shelves``) and ``weight``, its rating count plus one."""
    categories = array(
        lit(_ALL_FILMS),
        concat(lit("genre "), first_attribute_name("genres")),
        concat(lit("collection "), first_attribute_name("belongs_to_collection")),
    )
    return films.join(
        interactions.groupBy("kaggle_id").count(), "kaggle_id", "left"
    ).select(
        "kaggle_id",
        array_compact(categories).alias("shelves"),
        (zeroifnull("count") + 1).alias("weight"),
    )


def _paginate_categories(categorized: DataFrame) -> DataFrame:
    """Rank each category's films by descending rating count and group them in fixed-size pages."""
    weight = col("weight")
    entries = categorized.withColumn("shelf", explode("shelves")).withColumn(
        "obscurity", -weight
    )
    ranked = OrderedGroups(["shelf"], ["obscurity", "kaggle_id"]).scan(
        entries.drop("shelves"),
        place=sum_preceding(lit(1)),
        ahead=sum_preceding(weight),
        behind=sum_following(weight),
    )
    film = struct(
        "kaggle_id",
        "place",
        (weight / (col("ahead") + weight + col("behind"))).alias("shelf_share"),
        (weight / categorized.agg(F.sum(weight)).scalar()).alias("overall_share"),
    )
    page = floor(col("place") / FILMS_PER_PAGE)
    paged = ranked.select("shelf", page.alias("page"), film.alias("film"))
    return paged.groupBy("shelf", "page").agg(collect_list("film").alias("films"))


def _select_candidate_pages(
    users: DataFrame, interactions: DataFrame, categorized: DataFrame
) -> DataFrame:
    """Select the pages with each user's top unseen films, overall and per category they rated."""
    user_categories = lookup_join(
        interactions, categorized, ["kaggle_id"], "inner"
    ).select("user_id", explode("shelves").alias("shelf"), lit(1).alias("n_seen"))
    category_counts = (
        user_categories.union(users.select("user_id", lit(_ALL_FILMS), lit(0)))
        .groupBy("user_id", "shelf")
        .agg(F.sum("n_seen").alias("n_seen"))
    )
    last_page = floor((col("n_seen") + N_RECOMMENDATIONS - 1) / FILMS_PER_PAGE)
    target_user_counts = lookup_join(category_counts, users, ["user_id"], "left_semi")
    return target_user_counts.withColumn("page", explode(sequence(lit(0), last_page)))


def recommend(films: DataFrame, training: DataFrame, users: DataFrame) -> DataFrame:
    """Return ranked recommendations for each user, excluding films they rated in `training`."""
    interactions = materialize(
        training.select("user_id", col("movie_id").alias("kaggle_id"))
    )
    categorized = materialize(_categorize_films(films, interactions))
    candidate_pages = materialize(
        _select_candidate_pages(users, interactions, categorized)
    )
    affinity = when(col("shelf") == _ALL_FILMS, 0).otherwise(col("n_seen"))
    candidates = (
        SaltedTable(candidate_pages, ["shelf", "page"], fan_out=FILMS_PER_PAGE)
        .join(_paginate_categories(categorized))
        .select("user_id", "n_seen", affinity.alias("visits"), "films")
    )
    history = interactions.withColumnRenamed("kaggle_id", "seen_id")
    combined = candidates.unionByName(history, allowMissingColumns=True)
    score = col("visits") * col("shelf_share") + PREFERENCE_PRIOR * col("overall_share")
    # Duplicate pages compress well, so explode them only after this final shuffle.
    unseen = (
        repartition_by_size(
            combined,
            ["user_id"],
            candidate_pages.count() * N_RECOMMENDATIONS + interactions.count(),
        )
        .select("user_id", "n_seen", "visits", "seen_id", inline_outer("films"))
        .filter(
            col("seen_id").isNotNull()
            | (col("place") < col("n_seen") + N_RECOMMENDATIONS)
        )
        .groupBy("user_id", coalesce("seen_id", "kaggle_id").alias("kaggle_id"))
        .agg(F.max(score).alias("score"), count("seen_id").alias("times_seen"))
        .filter(col("times_seen") == 0)
    )
    order_by = [desc("score"), "kaggle_id"]
    recommendations = top_per_group(
        unseen, ["user_id"], order_by, N_RECOMMENDATIONS, "list_rank"
    )
    return recommendations.select("user_id", "list_rank", "kaggle_id", "score")


def recommend_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen catalogue films per active user, holding out their latest rating."""
    training, held_out = hold_out_latest(read_ratings(spark, data_dir))
    return recommend(read_films(spark, data_dir), training, held_out.select("user_id"))
