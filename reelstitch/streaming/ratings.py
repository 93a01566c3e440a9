"""Incrementally maintain rating counts, daily means, deduplicated ratings and user sessions.

Ratings can arrive weeks late and must still be counted, so watermarks cannot be used. To avoid
unbounded streaming state, history is kept in stored tables, and each micro-batch reads only the
periods it overlaps.
Each ``maintain_`` function returns a writer; the caller sets the trigger and starts the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from reelstitch.functions.dates import epoch_to_timestamp
from reelstitch.operators.batches import build_batch_overlap_filter
from reelstitch.operators.sessions import merge_sessions, build_session_fragments
from reelstitch.operators.tables import is_true
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import distinct_genres
from reelstitch.plans.ratings.cleaning import (
    convert_rating_lines,
    is_valid_rating,
    filter_valid_ratings,
)
from reelstitch.plans.ratings.counts import count_ratings
from reelstitch.plans.ratings.trends import aggregate_monthly_ratings, aggregate_ratings
from reelstitch.sources.quarantine import split_by_reason
from reelstitch.sources.store import Table, TableStore, sum_by_keys
from reelstitch.streaming.backfill import BATCH_BYTES, Feed, backfill
from reelstitch.streaming.sink import build_store_writer
from reelstitch.workspace import materialize

MAX_DELAY_DAYS = 7
SESSION_GAP_SECONDS = 30 * 60

# Time bucket size for stored state lookups. The supported date range spans 122,000 buckets.
PERIOD_SECONDS = 30 * 24 * 60 * 60

_TOTALS = ("n_ratings", "rating_sum")


def _get_max_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum count per film and rating. Counts only increase, so it is the latest."""
    return counts.groupBy("movie_id", "rating").agg(
        F.max("n_ratings").alias("n_ratings")
    )


def _merge_session_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes per session and drop retracted sessions.

    A session that was merged into another is retracted by a row with its totals negated.
    """
    return sum_by_keys("user_id", "first", "last")(changes).filter(
        col("n_ratings") != 0
    )


COUNTS = Table("rating_counts", merge=_get_max_counts)
DAILY = Table("daily_ratings", merge=sum_by_keys("movie_id", "rated_on"))
LATE = Table("late_ratings")
DISTINCT = Table("distinct_ratings")
QUARANTINE = Table("ratings_quarantine")
SESSIONS = Table("rating_sessions", merge=_merge_session_changes)
FILM_GENRES = Table("film_genres")
GENRE_MONTHS = Table("genre_months", merge=sum_by_keys("genre", "rated_month"))


def with_mean_rating(totals_df: DataFrame) -> DataFrame:
    """Replace the `rating_sum` column with `mean_rating`."""
    mean = col("rating_sum") / col("n_ratings")
    return totals_df.withColumn("mean_rating", mean).drop("rating_sum")


def maintain_counts(ratings_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Count ratings per film and rating value in Spark's state store, and write updated counts."""
    return build_store_writer(
        count_ratings(ratings_df),
        store,
        lambda updated_df: {COUNTS: updated_df},
        "update",
    )


def maintain_daily_totals(ratings_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Aggregate ratings per film and rating date, routing late arrivals to a separate table."""
    is_late = datediff("delivered_on", "rated_on") > MAX_DELAY_DAYS

    def compute_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        on_time_totals_df = aggregate_ratings(
            batch_df.filter(~is_late), "movie_id", "rated_on"
        )
        return {DAILY: on_time_totals_df, LATE: batch_df.filter(is_late)}

    return build_store_writer(
        filter_valid_ratings(ratings_df).drop("rated_at", "rated_year"),
        store,
        compute_changes,
    )


def maintain_distinct_ratings(
    lines_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Parse raw rating lines, quarantine invalid rows and deduplicate the rest across batches."""
    dedup_keys = ["user_id", "movie_id", "rating", "rated_epoch"]
    invalid_reason = when(
        ~is_true(is_valid_rating()), "incomplete, or off the scale or the calendar"
    )
    validated_df = (
        convert_rating_lines(lines_df)
        .withColumn("reason", coalesce("reason", invalid_reason))
        .withColumn("csv_text", when(col("reason").isNotNull(), col("csv_text")))
    )

    def compute_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        valid_df, rejected_df = split_by_reason(materialize(batch_df), lines_df.columns)
        new_df = valid_df.select(*dedup_keys).distinct()
        if store.has(DISTINCT):
            time_col = "rated_epoch"
            overlaps_batch = build_batch_overlap_filter(
                valid_df, time_col, PERIOD_SECONDS, time_col, time_col, margin=0
            )
            new_df = new_df.join(
                store.read(DISTINCT).filter(overlaps_batch), dedup_keys, "left_anti"
            )
        return {
            DISTINCT: new_df.sortWithinPartitions("rated_epoch"),
            QUARANTINE: rejected_df,
        }

    return build_store_writer(validated_df, store, compute_changes)


def maintain_sessions(ratings_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Sessionize ratings per user; a late rating extends or merges adjacent stored sessions."""
    events_df = ratings_df.filter(is_valid_rating()).select(
        "user_id",
        "rated_epoch",
        lit(1).alias("n_ratings"),
        col("rating").alias("rating_sum"),
    )

    def merge_fragments(fragments_df: DataFrame) -> DataFrame:
        return merge_sessions(fragments_df, "user_id", SESSION_GAP_SECONDS, _TOTALS)

    def compute_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        fragments_df = build_session_fragments(
            batch_df, "user_id", "rated_epoch", SESSION_GAP_SECONDS, _TOTALS
        )
        if not store.has(SESSIONS):
            return {
                SESSIONS: merge_fragments(fragments_df).sortWithinPartitions("last")
            }
        overlapping_df = store.changes(SESSIONS).filter(
            build_batch_overlap_filter(
                batch_df,
                "rated_epoch",
                PERIOD_SECONDS,
                "first",
                "last",
                SESSION_GAP_SECONDS,
            )
        )
        users_df = batch_df.select("user_id").distinct()
        existing_df = _merge_session_changes(
            overlapping_df.join(users_df, "user_id", "left_semi")
        )
        retractions_df = existing_df.withColumns({name: -col(name) for name in _TOTALS})
        # Unchanged sessions cancel out against their retractions and are not rewritten.
        rebuilt_df = merge_fragments(existing_df.unionByName(fragments_df))
        changes_df = _merge_session_changes(rebuilt_df.unionByName(retractions_df))
        return {SESSIONS: changes_df.sortWithinPartitions("last")}

    return build_store_writer(events_df, store, compute_changes)


def maintain_genre_totals(
    ratings_df: DataFrame, films_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Aggregate ratings per genre and month; films with no known genre are grouped under null.

    Each batch is pre-aggregated per film and month so that popular films do not skew the join.
    """
    if not store.has(FILM_GENRES):
        pairs_df = films_df.select("kaggle_id", explode(distinct_genres())).toDF(
            "movie_id", "genre"
        )
        store.commit(replace={FILM_GENRES: pairs_df})
    film_genres_df = store.read(FILM_GENRES)

    def compute_changes(batch_df: DataFrame) -> dict[Table, DataFrame]:
        by_genre_df = (
            aggregate_monthly_ratings(batch_df)
            .join(film_genres_df, "movie_id", "left")
            .drop("movie_id")
        )
        return {GENRE_MONTHS: GENRE_MONTHS.merge(by_genre_df)}

    return build_store_writer(ratings_df.drop("delivered_on"), store, compute_changes)


def stream_rating_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the ratings and return the final count per film and rating value."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "film_ratings")
    backfill(maintain_counts(feed.stream, store), feed, batch_bytes=batch_bytes)
    return store.read(COUNTS)


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the ratings and return each film's daily count and mean.

    Ratings delivered more than `MAX_DELAY_DAYS` late are excluded.
    """
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "film_ratings")
    backfill(maintain_daily_totals(feed.stream, store), feed, batch_bytes=batch_bytes)
    return with_mean_rating(store.read(DAILY))


def stream_rating_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the raw rating lines and return the deduplicated ratings."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "rating_lines")
    backfill(
        maintain_distinct_ratings(feed.stream, store), feed, batch_bytes=batch_bytes
    )
    rated_at = epoch_to_timestamp(col("rated_epoch")).alias("rated_at")
    return store.read(DISTINCT).select("user_id", "movie_id", "rating", rated_at)


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the ratings and return each user's sessions, using a 30-minute inactivity gap."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "film_ratings")
    backfill(maintain_sessions(feed.stream, store), feed, batch_bytes=batch_bytes)
    return with_mean_rating(store.read(SESSIONS)).select(
        "user_id",
        epoch_to_timestamp(col("first")).alias("session_start"),
        epoch_to_timestamp(col("last")).alias("session_end"),
        "n_ratings",
        "mean_rating",
    )


def stream_ratings_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the ratings and return the monthly count and mean of each catalogue genre."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "film_ratings")
    films_df = read_films(spark, data_dir)
    backfill(
        maintain_genre_totals(feed.stream, films_df, store),
        feed,
        batch_bytes=batch_bytes,
    )
    return with_mean_rating(store.read(GENRE_MONTHS))
