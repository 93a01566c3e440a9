"""Link scraped films to metadata by their attributes when the id-based link is broken.

Pairs matched by title id serve as labelled examples. Ids are never used as features.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    levenshtein,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from reelstitch.functions.text import plain_title
from reelstitch.learning.training import (
    fit_match_probability,
    is_training,
    split_by_release,
    build_weighted_examples,
)
from reelstitch.operators.blocking import join_by_blocks
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.fuzzy import with_edit_signatures
from reelstitch.operators.joins import many_to_many_join
from reelstitch.plans.catalog.reconcile import filter_accepted_pairs, join_sources
from reelstitch.plans.metadata.cleaning import read_metadata
from reelstitch.plans.scrape.cleaning import read_clean_films
from reelstitch.workspace import materialize

MATCH_THRESHOLD = 0.5

# Sentinel values that cannot collide with a valid year or an adjacent one.
_UNDATED, _ANY_YEAR = -1, -2

_MEASURES = ("runtime", "budget", "revenue")
_COMPARISON_COLUMNS = ("title", "release_date", *_MEASURES)


def _agreement_score(condition: Column) -> Column:
    """Encode a comparison as 1 if true, -1 if false and 0 if null."""
    return zeroifnull(2 * condition.cast("int") - 1)


def _build_match_features(page: Column, metadata_row: Column) -> dict[str, Column]:
    edit_distance = levenshtein(page["title"], metadata_row["title"], 2)
    dates = page["release_date"], metadata_row["release_date"]
    features = {
        "same_title": _agreement_score(edit_distance == 0),
        "near_title": _agreement_score(edit_distance >= 0),
        "same_month": _agreement_score(
            trunc(dates[0], "month") == trunc(dates[1], "month")
        ),
        "near_year": _agreement_score(F.abs(F.year(dates[0]) - F.year(dates[1])) <= 1),
    }
    for name in _MEASURES:
        features[f"near_{name}"] = _agreement_score(
            F.abs(log(page[name]) - log(metadata_row[name])) < 0.1
        )
    return features


def _generate_blocking_keys(df: DataFrame, probing: bool) -> DataFrame:
    """Generate blocking keys for each ``row_no``.

    A scraped page is paired with exactly these metadata rows, with no cap on their number:

    - those with a title within one edit, if the years are within one or either is unknown;
    - those with a title within one edit and the same runtime.
    """
    year = F.year("release_date")
    runtime = when(col("runtime") > 0, col("runtime"))
    if probing:
        near_years = array(year - 1, year, year + 1, lit(_UNDATED))
        years = when(year.isNull(), array(lit(_ANY_YEAR))).otherwise(near_years)
    else:
        years = array(coalesce(year, lit(_UNDATED)), lit(_ANY_YEAR))
    signatures = with_edit_signatures(df, "title", "block", probing)
    by_year = signatures.withColumn("year", explode(years))
    with_runtime = signatures.filter(runtime.isNotNull())
    return by_year.select(xxhash64("block", "year").alias("block"), "row_no").union(
        with_runtime.select(xxhash64("block", runtime), "row_no")
    )


def _candidates(pages: DataFrame, metadata_rows: DataFrame) -> DataFrame:
    """Return the distinct (``page``, ``row``) pairs that share a blocking key or release date.

    The pair count is quadratic in the films per date, so reduce the result before any shuffle.
    """
    block_pairs = join_by_blocks(
        _generate_blocking_keys(pages, probing=True),
        _generate_blocking_keys(metadata_rows, probing=False),
    )
    page_structs = pages.select("release_date", struct("*").alias("page"))
    metadata_structs = metadata_rows.select("release_date", struct("*").alias("row"))
    is_same_day = col("page.release_date") == col("row.release_date")
    title_pairs = materialize(
        block_pairs.join(page_structs, col("probe.row_no") == col("page.row_no"))
        .join(metadata_structs, col("found.row_no") == col("row.row_no"))
        .filter(~is_same_day.eqNullSafe(True))
        .select("page", "row")
    )
    with_dates = (
        df.dropna(subset=["release_date"]) for df in (page_structs, metadata_structs)
    )
    return title_pairs.union(
        many_to_many_join(*with_dates, ["release_date"]).select("page", "row")
    )


def link_records(films: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the most likely metadata match for each film in the unlinked and test splits."""
    normalized = materialize(
        films.withColumn("title", plain_title(col("title")))
        .withColumnsRenamed({"running_time": "runtime", "box_office": "revenue"})
        .select("record_pos", "imdb_id", *_COMPARISON_COLUMNS)
    )
    linked = filter_accepted_pairs(
        join_sources(normalized.dropna(subset=["imdb_id"]), metadata)
    )
    row_no = monotonically_increasing_id().alias("row_no")
    pages = materialize(
        normalized.join(
            linked.groupBy("record_pos").count(), "record_pos", "left"
        ).select(
            *normalized.columns,
            split_by_release(col("count").isNotNull(), "unlinked"),
            row_no,
        )
    )
    titles = array_distinct(transform(array("title", "original_title"), plain_title))
    metadata_rows = materialize(
        metadata.withColumn("title", explode(titles))
        .groupBy(*_COMPARISON_COLUMNS)
        .agg(
            F.min("line_no").alias("line_no"),
            min_by("imdb_id", "line_no").alias("imdb_id"),
        )
        .select("*", row_no)
    )

    features = _build_match_features(col("page"), col("row"))
    candidates = (
        _candidates(pages, metadata_rows)
        .withColumns(features)
        .withColumn("same_id", col("page.imdb_id").eqNullSafe(col("row.imdb_id")))
        .select(
            "page.record_pos", "page.split_name", "row.line_no", "same_id", *features
        )
    )
    example_counts = materialize(
        candidates.filter(is_training()).groupBy("same_id", *features).count()
    )
    examples = build_weighted_examples(example_counts)
    confidence = fit_match_probability(
        examples, list(features), col("same_id"), col("weight")
    )
    matches = (
        candidates.filter(~is_training())
        .select("record_pos", "line_no", confidence.alias("confidence"))
        .filter(col("confidence") >= MATCH_THRESHOLD)
    )
    best_matches = dedup_keep_first(
        matches, ["record_pos"], [desc("confidence"), "line_no"]
    )
    target_pages = pages.filter(~is_training()).select("record_pos", "split_name")
    return target_pages.join(best_matches, "record_pos", "left")


def learned_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link films to metadata rows without ids; films with no likely match get nulls."""
    return link_records(
        read_clean_films(spark, data_dir), read_metadata(spark, data_dir)
    )
