"""Audit the join between the sources for dropped rows, backfilled values and conflicts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    get,
    inline,
    isnotnull,
    last_day,
    lit,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
    year,
    zeroifnull,
)

from reelstitch.film_rules import SHARED_MEASURES
from reelstitch.functions.cells import cell_items, cell_kind, cell_text
from reelstitch.functions.dates import extract_date_token, detect_date_format
from reelstitch.operators.quality import value_counts
from reelstitch.operators.tables import fill_sentinel, is_true, explode_labelled_rows
from reelstitch.plans.catalog.reconcile import (
    filter_accepted_pairs,
    join_sources,
    read_pairs,
)
from reelstitch.plans.metadata.changes import parse_delivered_versions
from reelstitch.plans.metadata.cleaning import (
    CASTS,
    is_not_adult,
    filter_non_adult,
    read_metadata,
)
from reelstitch.plans.ratings.cleaning import parse_rating_lines, read_ratings
from reelstitch.plans.scrape.cleaning import (
    clean_films,
    film_field,
    deduplicate_films,
    read_pages,
    parse_film_pages,
)
from reelstitch.plans.scrape.deliveries import read_delivered_pages
from reelstitch.sources.tables import METADATA_FIELDS, read_table
from reelstitch.workspace import materialize

# Why a rated film is missing from the catalogue, indexed by the number of stages its id passed.
DROP_REASONS = ("no_metadata", "metadata_dropped", "no_partner", "rejected")


def _is_counted_rating() -> Column:
    return isnotnull("user_id") & isnotnull("movie_id") & isnotnull("rating")


def _count_stage_rows(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(
        *(zeroifnull(count).alias(stage) for stage, count in counts.items())
    )
    return totals.unpivot([], None, "stage_name", "n_rows")


def unpivot_measures(pairs: DataFrame) -> DataFrame:
    """Return one row per accepted pair and shared measure, with the value from each source."""
    measures = {
        name: {
            "metadata_value": col(metadata).cast("double"),
            "scraped_value": col(scraped),
        }
        for name, (metadata, scraped) in SHARED_MEASURES.items()
    }
    unpivoted = filter_accepted_pairs(pairs).select(
        "*", explode_labelled_rows("measure_name", measures)
    )
    return unpivoted.select(
        "line_no", "measure_name", "kaggle_id", "metadata_value", "scraped_value"
    )


def compute_measure_agreement(pairs: DataFrame) -> DataFrame:
    """Compute source coverage, conflicts (over 10% apart) and correlation per shared measure."""

    def summarize_measure(name: str, metadata: Column, scraped: Column) -> Column:
        in_metadata = is_true(metadata > 0)
        in_scrape = is_true(scraped > 0)
        in_both = in_metadata & in_scrape
        is_conflict = 10 * F.abs(F.round(metadata) - F.round(scraped)) > F.round(
            metadata
        )
        x = when(in_both, metadata)
        y = when(in_both, scraped)
        # In ANSI mode, ``corr`` fails if either column is constant.
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return struct(
            lit(name).alias("measure_name"),
            count_if(in_both).alias("n_both"),
            count_if(in_metadata & ~in_scrape).alias("n_metadata_only"),
            count_if(~in_metadata & in_scrape).alias("n_scraped_only"),
            count_if(~in_metadata & ~in_scrape).alias("n_neither"),
            count_if(in_both & is_conflict).alias("n_conflict"),
            when(both_vary, correlation).alias("correlation"),
        )

    summaries = [
        summarize_measure(name, col(metadata).cast("double"), col(scraped))
        for name, (metadata, scraped) in SHARED_MEASURES.items()
    ]
    totals = filter_accepted_pairs(pairs).agg(array(*summaries).alias("measures"))
    return totals.select(inline("measures"))


def compute_row_funnel(
    raw_pages: DataFrame, raw_metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the rows that reach each stage of a load, reading pages and ratings only once."""
    films = materialize(
        parse_film_pages(raw_pages, ["release_date"]).drop("record_json")
    )
    pair_counts = (
        join_sources(
            deduplicate_films(films), CASTS.accepted(filter_non_adult(raw_metadata))
        )
        .groupBy(col("kaggle_id").alias("movie_id"))
        .agg(
            F.count("*").alias("n_pairs"),
            count_if(~col("rejected")).alias("n_accepted"),
        )
    )
    rating_counts = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_read"), count_if(_is_counted_rating()).alias("n_counted")
    )
    n_rows = F.count("*")
    stage_counts = [
        _count_stage_rows(raw_pages, scraped_read=n_rows),
        _count_stage_rows(
            films.groupBy("imdb_id").count(),
            scraped_screened=F.sum("count"),
            scraped_kept=n_rows,
        ),
        _count_stage_rows(
            CASTS.convert(raw_metadata),
            metadata_read=n_rows,
            metadata_not_adult=count_if(is_not_adult()),
            metadata_clean=count_if(is_not_adult() & col("reason").isNull()),
        ),
        _count_stage_rows(
            pair_counts.join(rating_counts, "movie_id", "full"),
            pairs_matched=F.sum("n_pairs"),
            catalog_rows=F.sum("n_accepted"),
            ratings_read=F.sum("n_read"),
            ratings_counted=F.sum("n_counted"),
            ratings_attached=F.sum(when(col("n_accepted") > 0, col("n_counted"))),
        ),
    ]
    return reduce(DataFrame.unionByName, stage_counts)


def video_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue films by video flag, to show that dropping the column loses little."""
    return value_counts(filter_accepted_pairs(read_pairs(spark, data_dir)), ["video"])


def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue films by scraped language; a list is one value, distinct from a string."""
    language = film_field("Language")
    pages = read_pages(spark, data_dir).withColumns(
        {
            "cell_kind": coalesce(cell_kind(language), lit("missing")),
            "cell_items": coalesce(cell_items(language), array()),
        }
    )
    pairs = join_sources(clean_films(pages), read_metadata(spark, data_dir))
    return value_counts(filter_accepted_pairs(pairs), ["cell_kind", "cell_items"])


def load_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts for all three sources at every stage of a full load."""
    snapshot_tables = ("scraped_films", "film_metadata", "film_ratings")
    return compute_row_funnel(
        *(read_table(spark, data_dir, name) for name in snapshot_tables)
    )


def source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage and agreement for runtime, budget and revenue."""
    return compute_measure_agreement(read_pairs(spark, data_dir))


def scraped_date_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped dates that match the metadata by day, month and year, per date format."""
    date_format = detect_date_format(
        extract_date_token(cell_text(film_field("Release date")))
    )
    films = clean_films(
        read_pages(spark, data_dir).withColumn("date_form", date_format)
    )
    scraped_date = col("release_date_wiki")
    metadata_date = col("release_date_kaggle")
    return (
        filter_accepted_pairs(join_sources(films, read_metadata(spark, data_dir)))
        .filter(scraped_date.isNotNull() & metadata_date.isNotNull())
        .groupBy("date_form")
        .agg(
            F.count("*").alias("n_pairs"),
            count_if(scraped_date == metadata_date).alias("n_same_day"),
            count_if(last_day(scraped_date) == last_day(metadata_date)).alias(
                "n_same_month"
            ),
            count_if(year(scraped_date) == year(metadata_date)).alias("n_same_year"),
        )
    )


def zero_fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied each runtime, budget and revenue in the catalogue."""
    measures = unpivot_measures(read_pairs(spark, data_dir))
    filled = fill_sentinel(
        measures, {"final_value": ("metadata_value", "scraped_value")}
    )
    origin = (
        when(zeroifnull("final_value") == 0, "none")
        .when(col("metadata_value") == 0, "scraped")
        .otherwise("metadata")
    )
    return filled.withColumn("origin", origin)


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated films missing from the catalogue, with the stage that dropped each one."""
    paired_stage_count = when(col("rejected"), 3).otherwise(len(DROP_REASONS))
    stages_passed = (
        read_table(spark, data_dir, "film_metadata")
        .select(col("id").alias("movie_id"), lit(1).alias("n_stages"))
        .union(read_metadata(spark, data_dir).select("id", lit(2)))
        .union(read_pairs(spark, data_dir).select("kaggle_id", paired_stage_count))
        .groupBy("movie_id")
        .agg(F.max("n_stages").alias("n_stages"))
    )
    rating_counts = (
        read_ratings(spark, data_dir)
        .filter(_is_counted_rating())
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users")
        )
    )
    reason = get(lit(list(DROP_REASONS)), zeroifnull("n_stages"))
    with_reason = rating_counts.join(stages_passed, "movie_id", "left").withColumn(
        "reason", reason
    )
    return with_reason.dropna(subset=["reason"]).drop("n_stages")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all input quarantined during parsing or casting, with its source and reason."""
    metadata = CASTS.rejected(
        read_table(spark, data_dir, "film_metadata").filter(is_not_adult())
    )
    row_json = to_json(struct(*METADATA_FIELDS)).alias("raw_text")
    deliveries = parse_delivered_versions(read_table(spark, data_dir, "metadata_lines"))
    quarantined_by_source = {
        "scrape_files": read_delivered_pages(spark, data_dir).quarantined,
        "film_metadata": metadata.select("line_no", row_json, "reason"),
        "metadata_lines": deliveries.quarantined,
        "rating_lines": parse_rating_lines(
            read_table(spark, data_dir, "rating_lines")
        ).quarantined,
    }
    column_renames = {"file_no": "row_no", "line_no": "row_no", "csv_text": "raw_text"}
    labelled = [
        df.withColumnsRenamed(column_renames).withColumn("source_name", lit(name))
        for name, df in quarantined_by_source.items()
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)
    return combined.select("source_name", "row_no", "element_no", "reason", "raw_text")
