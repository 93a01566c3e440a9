"""Join scraped films to metadata, resolve conflicting values and attach the rating counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from reelstitch import film_rules as rules
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.histogram import attach_counts
from reelstitch.operators.joins import (
    find_hot_values,
    inner_join_suffixed,
    join_first_rows,
)
from reelstitch.operators.tables import fill_sentinel, is_true
from reelstitch.plans.metadata.cleaning import read_metadata
from reelstitch.plans.ratings.cleaning import read_ratings
from reelstitch.plans.ratings.counts import (
    VALUE_COUNTS,
    count_ratings,
    full_histogram,
    scale_counts,
)
from reelstitch.plans.scrape.cleaning import (
    deduplicate_films,
    read_raw_pages,
    parse_film_pages,
)
from reelstitch.sources.store import Table, TableStore
from reelstitch.sources.tables import read_table

MOVIES_WITH_RATINGS = Table("movies_with_ratings")

_SUFFIXES = ("_wiki", "_kaggle")

# Maps joined column names to catalogue column names. Where both sources have a field,
# the metadata takes precedence.
_CATALOG_NAMES = {
    "url": "wikipedia_url",
    "title_kaggle": "title",
    "release_date_kaggle": "release_date",
    "production_companies_kaggle": "production_companies",
}


def is_implausible(page_date: Column, metadata_date: Column) -> Column:
    """Check whether a recent film's page is matched to an old film; false if a date is null."""
    return is_true(
        (page_date > rules.RECENT_PAGE_AFTER)
        & (metadata_date < rules.OLD_METADATA_BEFORE)
    )


def join_sources(
    films: DataFrame, metadata: DataFrame, sizes_known: bool = False
) -> DataFrame:
    """Join cleaned films to metadata on IMDb id, flagging implausible pairs as ``rejected``.

    The join is null-safe, and shared columns get the suffixes ``_wiki`` and ``_kaggle``.
    Spark underestimates the size of freshly parsed pages tenfold and would broadcast too much
    data, so a sort-merge join is forced. Set `sizes_known` when both sides are stored tables
    to let Spark choose the join strategy.
    """
    if not sizes_known:
        films = films.hint("merge")
    return _flag_rejected_pairs(
        inner_join_suffixed(films, metadata, "imdb_id", _SUFFIXES)
    )


def join_first_pages(
    films: DataFrame, metadata: DataFrame, hot_ids: list[str | None]
) -> DataFrame:
    """Deduplicate film pages and join them like `join_sources`, shuffling the pages only once.

    Each film's first page is selected within the join task, so that task cannot be split for
    skew. The `hot_ids`, each shared by many metadata rows, are therefore deduplicated and joined
    in separate steps, which allows splitting.
    """
    is_hot = array("imdb_id").isin(
        *(array(lit(value).cast("string")) for value in hot_ids)
    )
    sides = (side.filter(~is_hot) if hot_ids else side for side in (films, metadata))
    pairs = _flag_rejected_pairs(
        join_first_rows(*sides, "imdb_id", "record_pos", _SUFFIXES)
    )
    if not hot_ids:
        return pairs
    hot_films = deduplicate_films(films.filter(is_hot))
    return pairs.unionByName(join_sources(hot_films, metadata.filter(is_hot)))


def _flag_rejected_pairs(pairs: DataFrame) -> DataFrame:
    is_rejected = is_implausible(col("release_date_wiki"), col("release_date_kaggle"))
    return pairs.withColumnRenamed("id", "kaggle_id").withColumn(
        "rejected", is_rejected
    )


def filter_accepted_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs accepted into the catalogue."""
    return pairs.filter(~col("rejected"))


def reconcile(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one catalogue row per accepted pair, with the pair's `extra_cols` appended."""
    filled = fill_sentinel(filter_accepted_pairs(pairs), rules.SHARED_MEASURES)
    return filled.withColumnsRenamed(_CATALOG_NAMES).select(
        *rules.CATALOG_COLUMNS, *extra_cols
    )


def build_keyed_catalog(pairs: DataFrame) -> DataFrame:
    """Build one catalogue row per film id from its first metadata row matched on an IMDb id."""
    with_ids = pairs.filter(col("kaggle_id").isNotNull() & col("imdb_id").isNotNull())
    reconciled = reconcile(with_ids, "line_no")
    return dedup_keep_first(reconciled, ["kaggle_id"], ["line_no"]).drop("line_no")


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and join the scrape and metadata snapshots."""
    films = parse_film_pages(read_raw_pages(spark, data_dir)).drop("record_json")
    hot_ids = find_hot_values(read_table(spark, data_dir, "film_metadata"), "imdb_id")
    return join_first_pages(films, read_metadata(spark, data_dir), hot_ids)


def read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed catalogue as a lazy plan, so that reports benefit from column pruning."""
    return build_keyed_catalog(read_pairs(spark, data_dir))


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair with the overlapping fields of both sources side by side."""
    return read_pairs(spark, data_dir).select(
        "record_pos",
        "line_no",
        "imdb_id",
        "kaggle_id",
        "title_wiki",
        "title_kaggle",
        "budget_wiki",
        "budget_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
        "rejected",
    )


def reconciled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film catalogue, preferring metadata and filling its zeros from scraped pages."""
    return reconcile(read_pairs(spark, data_dir))


def catalog_with_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the catalogue with a count per observed rating; return it with on-scale counts only.

    Ratings are aggregated to one row per film before they are joined to the catalogue.
    """
    store = TableStore(spark, output_dir)
    counts = store.publish(VALUE_COUNTS, count_ratings(read_ratings(spark, data_dir)))
    enriched = attach_counts(
        reconciled_catalog(spark, data_dir), "kaggle_id", full_histogram(counts)
    )
    stored = store.publish(MOVIES_WITH_RATINGS, enriched)
    return stored.select(*rules.CATALOG_COLUMNS, *scale_counts(stored, absent=0))
