"""Use titles and release years to find films that the id join misses or mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    struct,
    when,
    year,
)

from reelstitch.functions.text import plain_title
from reelstitch.operators.fuzzy import join_within_one_edit
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.tables import with_column_evaluated_once
from reelstitch.plans.catalog.reconcile import (
    filter_accepted_pairs,
    is_implausible,
    read_pairs,
)
from reelstitch.plans.metadata.cleaning import read_metadata
from reelstitch.plans.scrape.cleaning import read_clean_films
from reelstitch.workspace import materialize

SUSPECT_YEAR_GAP = 2


def find_unmatched_rows(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the cleaned rows of either source that are in no accepted pair, with the reason."""
    film_cols = ["imdb_id", "title", "release_date"]
    scraped_rows = materialize(
        films.select(col("record_pos").alias("row_no"), *film_cols)
    )
    metadata_rows = metadata.select(col("line_no").alias("row_no"), *film_cols)
    release_date = col("release_date")
    match_date = col("partner_date")

    def find_unmatched(
        source: str, df: DataFrame, other_df: DataFrame, is_rejected
    ) -> DataFrame:
        # A metadata row has at most one match. All of a page's matches are rejected
        # if none has a null date and the one with the latest date is rejected.
        latest_date = when(every(release_date.isNotNull()), F.max(release_date))
        match_stats = other_df.groupBy("imdb_id").agg(
            count("*").alias("n_partners"), latest_date.alias("partner_date")
        )
        reason = when(col("n_partners").isNull(), "no_partner").when(
            is_rejected, "rejected"
        )
        with_reason = lookup_join(df, match_stats, ["imdb_id"]).select(
            lit(source).alias("source_name"),
            "row_no",
            *film_cols,
            reason.alias("reason"),
        )
        return with_reason.dropna(subset=["reason"])

    return find_unmatched(
        "scraped", scraped_rows, metadata_rows, is_implausible(release_date, match_date)
    ).union(
        find_unmatched(
            "metadata",
            metadata_rows,
            scraped_rows,
            is_implausible(match_date, release_date),
        )
    )


def find_suspicious_pairs(pairs: DataFrame) -> DataFrame:
    """Return accepted pairs whose titles or release years suggest a false match.

    A pair qualifies if its title edit distance exceeds half the length of the longer normalized
    title, or if its years differ by more than `SUSPECT_YEAR_GAP`.
    """
    output_cols = ["record_pos", "line_no", "imdb_id", "title_wiki", "title_kaggle"]
    normalized = filter_accepted_pairs(pairs).select(
        *output_cols,
        plain_title(col("title_wiki")).alias("plain_wiki"),
        plain_title(col("title_kaggle")).alias("plain_kaggle"),
        F.abs(year("release_date_wiki") - year("release_date_kaggle")).alias(
            "year_gap"
        ),
    )
    wiki = col("plain_wiki")
    kaggle = col("plain_kaggle")
    distance = when(wiki == kaggle, 0).otherwise(levenshtein(wiki, kaggle))
    titles_differ = 2 * col("title_distance") > greatest(length(wiki), length(kaggle))
    return (
        with_column_evaluated_once(normalized, "title_distance", distance)
        .filter(titles_differ | (col("year_gap") > SUSPECT_YEAR_GAP))
        .select(*output_cols, "title_distance", "year_gap")
    )


def link_by_title_and_year(unmatched: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched scraped row to the best unmatched metadata row.

    Candidates must be within one title edit and one release year. Matching runs once per
    distinct title and year, regardless of how many rows share them.
    """
    normalized = materialize(
        unmatched.select(
            "source_name",
            "row_no",
            plain_title(col("title")).alias("title"),
            year("release_date").alias("year"),
        ).dropna()
    )
    scraped = normalized.filter(col("source_name") == "scraped")
    candidates = (
        normalized.filter(col("source_name") == "metadata")
        .groupBy(col("title").alias("offered_title"), col("year").alias("offered_year"))
        .agg(F.min("row_no").alias("line_no"), count("*").alias("n_rows"))
        .withColumn(
            "year", explode(expr("sequence(offered_year - 1, offered_year + 1)"))
        )
    )
    scraped_keys = scraped.select("title", "year").distinct()
    sort_key = struct(
        col("distance").alias("title_distance"),
        F.abs(col("year") - col("offered_year")).alias("year_gap"),
        "line_no",
    )
    best_matches = (
        join_within_one_edit(
            scraped_keys, candidates, "title", "offered_title", on=["year"]
        )
        .groupBy("title", "year")
        .agg(F.min(sort_key).alias("best"), F.sum("n_rows").alias("n_candidates"))
    )
    linked = lookup_join(scraped, best_matches, ["title", "year"], "inner")
    return linked.select(
        col("row_no").alias("record_pos"),
        "best.line_no",
        "best.title_distance",
        "best.year_gap",
        "n_candidates",
    )


def unmatched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned films excluded from the catalogue as unmatched or rejected."""
    return find_unmatched_rows(
        read_clean_films(spark, data_dir), read_metadata(spark, data_dir)
    )


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely false matches that pass the fixed date rule."""
    return find_suspicious_pairs(read_pairs(spark, data_dir))


def title_year_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover films that the id join misses by fuzzy matching on title and year."""
    return link_by_title_and_year(unmatched_films(spark, data_dir))
