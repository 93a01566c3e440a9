"""Incrementally update film tables as scrape files and metadata changes arrive.

Each ``maintain_`` function returns a writer; the caller sets the trigger and starts the query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from reelstitch.film_rules import CATALOG_COLUMNS, SCRAPED_PARSED_COLUMNS
from reelstitch.operators.batches import build_batch_overlap_filter
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.joins import lookup_join, many_to_many_join
from reelstitch.plans.catalog.reconcile import join_sources, reconcile
from reelstitch.plans.metadata.changes import (
    QUARANTINE,
    parse_delivered_versions,
    latest_versions,
    latest_first_order,
    build_initial_versions,
)
from reelstitch.plans.metadata.cleaning import (
    is_not_adult,
    read_metadata,
    split_metadata_lines,
)
from reelstitch.plans.scrape.cleaning import (
    first_record_per_film,
    read_clean_films,
    parse_film_pages,
)
from reelstitch.sources.json_records import split_json_arrays
from reelstitch.sources.store import Table, TableStore
from reelstitch.streaming.backfill import Feed, backfill
from reelstitch.streaming.sink import build_store_writer
from reelstitch.workspace import materialize

NEW_FILM_COLUMNS = ("title", "director", *SCRAPED_PARSED_COLUMNS)
MATCH_WINDOW_DAYS = 30


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per film, preferring a version's catalog row over its tombstone."""
    return dedup_keep_first(
        entries, ["kaggle_id"], [*latest_first_order(), col("imdb_id").isNull()]
    )


KNOWN_IDS = Table("known_title_ids")
NEW_FILMS = Table("new_films")
SCRAPE_QUARANTINE = Table("scrape_quarantine")
SCRAPED_FILMS = Table("scraped_films")
CATALOG_ENTRIES = Table("catalog_entries", merge=_get_latest_entries)
REPORTS = Table("film_reports")
MATCHES = Table("matched_deliveries")


def maintain_new_films(
    files: DataFrame, known_films: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Clean incoming scrape files and append the first page for each new IMDb ID."""
    if not store.has(KNOWN_IDS):
        store.commit(replace={KNOWN_IDS: known_films.select("imdb_id")})

    def process_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        pages, quarantined_df = split_json_arrays(batch_df, "file_text")
        films = parse_film_pages(pages, NEW_FILM_COLUMNS).drop("record", "record_json")
        deduped_films = materialize(
            dedup_keep_first(films, ["imdb_id"], ["file_no", "element_no"])
        )
        seen_ids = store.read(KNOWN_IDS)
        if store.has(NEW_FILMS):
            seen_ids = seen_ids.union(store.read(NEW_FILMS).select("imdb_id"))
        # Semi-join against the batch first to avoid shuffling the seen IDs when the batch is small.
        duplicate_ids = lookup_join(seen_ids, deduped_films, ["imdb_id"], "left_semi")
        new_films = lookup_join(deduped_films, duplicate_ids, ["imdb_id"], "left_anti")
        return {NEW_FILMS: new_films, SCRAPE_QUARANTINE: quarantined_df}

    return build_store_writer(files, store, process_batch)


def _build_catalog_rows(films: DataFrame, versions: DataFrame) -> DataFrame:
    joined_df = join_sources(
        films, versions.filter(~col("is_removal")), sizes_known=True
    )
    return reconcile(joined_df, "exported_at", "line_no")


def _build_catalog_entries(films: DataFrame, versions: DataFrame) -> DataFrame:
    """Build each version's catalog row, if any, and a tombstone that supersedes earlier rows."""
    tombstones = versions.select(col("id").alias("kaggle_id"), "exported_at", "line_no")
    return _build_catalog_rows(films, versions).unionByName(
        tombstones, allowMissingColumns=True
    )


def maintain_catalog(
    lines: DataFrame, films: DataFrame, metadata: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Initialize the catalog from the cleaned snapshots, then apply each batch of metadata changes.

    Each batch reconciles only the films it changes. Read the result with `read_current_catalog`.
    """
    if not store.has(CATALOG_ENTRIES):
        films_with_id = store.publish(
            SCRAPED_FILMS, films.filter(col("imdb_id").isNotNull())
        )
        store.publish(
            CATALOG_ENTRIES,
            _build_catalog_rows(films_with_id, build_initial_versions(metadata)),
        )
    films_with_id = store.read(SCRAPED_FILMS)

    def process_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        versions, quarantined_df = parse_delivered_versions(batch_df)
        entries = _build_catalog_entries(
            films_with_id, materialize(latest_versions(versions))
        )
        return {CATALOG_ENTRIES: entries, QUARANTINE: quarantined_df}

    return build_store_writer(lines, store, process_batch)


def read_current_catalog(store: TableStore) -> DataFrame:
    """Read the output of `maintain_catalog`, excluding films whose latest entry is a tombstone."""
    return (
        store.read(CATALOG_ENTRIES).dropna(subset=["imdb_id"]).select(*CATALOG_COLUMNS)
    )


def _join_within_match_window(
    scrape_reports: DataFrame, metadata_reports: DataFrame
) -> DataFrame:
    """Join scrape reports to metadata reports on IMDb ID, at most `MATCH_WINDOW_DAYS` apart."""
    # Add a time bucket to the join key to avoid comparing each report with the film's full history.
    day = col("day")
    bucket_days = 2 * MATCH_WINDOW_DAYS
    buckets = sequence(
        *(
            floor((day + offset) / bucket_days)
            for offset in (-MATCH_WINDOW_DAYS, MATCH_WINDOW_DAYS)
        )
    )
    pages = scrape_reports.filter(col("file_no").isNotNull()).select(
        "file_no",
        "element_no",
        "imdb_id",
        col("title").alias("title_wiki"),
        day.alias("scraped_day"),
        explode(buckets).alias("period"),
    )
    metadata_records = metadata_reports.filter(col("line_no").isNotNull()).select(
        "line_no",
        "imdb_id",
        col("title").alias("title_kaggle"),
        "day",
        floor(day / bucket_days).alias("period"),
    )
    return (
        many_to_many_join(pages, metadata_records, ["imdb_id", "period"])
        .withColumn("gap_days", day - col("scraped_day"))
        .filter(F.abs("gap_days") <= MATCH_WINDOW_DAYS)
        .select(
            "file_no",
            "element_no",
            "line_no",
            "imdb_id",
            "title_wiki",
            "title_kaggle",
            "gap_days",
        )
    )


def maintain_matches(
    files: DataFrame, lines: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Match pages and metadata records that share an IMDb ID and are at most 30 days apart.

    Either side may arrive arbitrarily late, so both are retained in the reports table. A match is
    written by the batch in which its second record arrives.
    """
    films = parse_film_pages(split_json_arrays(files, "file_text").accepted, ["title"])
    scrape_reports = films.select(
        "file_no",
        "element_no",
        "imdb_id",
        "title",
        unix_date("delivered_on").alias("day"),
    )
    metadata_records = split_metadata_lines(lines).accepted.filter(is_not_adult())
    metadata_reports = metadata_records.select(
        "line_no", "imdb_id", "title", unix_date(to_date("exported_at")).alias("day")
    )
    reports = scrape_reports.unionByName(
        metadata_reports, allowMissingColumns=True
    ).dropna(subset=["imdb_id"])

    def process_batch(batch_df: DataFrame) -> dict[Table, DataFrame]:
        batch_df = materialize(batch_df)
        if not store.has(REPORTS):
            return {
                MATCHES: _join_within_match_window(batch_df, batch_df),
                REPORTS: batch_df,
            }
        history_df = store.read(REPORTS).filter(
            build_batch_overlap_filter(
                batch_df, "day", 30, "day", "day", MATCH_WINDOW_DAYS
            )
        )
        matches = _join_within_match_window(batch_df, history_df.union(batch_df)).union(
            _join_within_match_window(history_df, batch_df)
        )
        return {MATCHES: matches, REPORTS: batch_df}

    return build_store_writer(reports, store, process_batch)


def stream_scraped_first_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the scrape files and return the cleaned films that are not in the snapshot."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "scrape_files")
    backfill(
        maintain_new_films(feed.stream, first_record_per_film(spark, data_dir), store),
        feed,
    )
    return store.read(NEW_FILMS).select(
        "file_no", "element_no", "imdb_id", *NEW_FILM_COLUMNS
    )


def stream_catalog_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the metadata changes and return the updated catalog, without a full reload."""
    store = TableStore(spark, output_dir)
    feed = Feed(store, data_dir, "metadata_lines")
    films = read_clean_films(spark, data_dir)
    metadata = read_metadata(spark, data_dir)
    backfill(maintain_catalog(feed.stream, films, metadata, store), feed)
    return read_current_catalog(store)


def stream_match_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream scrape and metadata deliveries and return same-film pairs within the match window."""
    store = TableStore(spark, output_dir)
    scrape_feed = Feed(store, data_dir, "scrape_files")
    metadata_feed = Feed(store, data_dir, "metadata_lines")
    backfill(
        maintain_matches(scrape_feed.stream, metadata_feed.stream, store),
        scrape_feed,
        metadata_feed,
    )
    return store.read(MATCHES)
