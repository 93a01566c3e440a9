"""Data quality audits of the keys, formats and links that the scrape cleaning rules rely on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_estimate,
    length,
    lit,
    map_keys,
    size,
    sort_array,
    try_divide,
    when,
)

from reelstitch import film_rules as rules
from reelstitch.functions.cells import cell_items, cell_kind, cell_text
from reelstitch.functions.identifiers import FULL_TITLE_ID_PATTERN, extract_identifier
from reelstitch.functions.money import collapse_money_ranges, extract_money_token
from reelstitch.functions.sketches import distinct_sketch
from reelstitch.functions.text import text_shape
from reelstitch.operators.records import (
    get_cell,
    profile_keys,
    collect_synonym_candidates,
)
from reelstitch.operators.tables import take_first_rows, explode_labelled_rows
from reelstitch.plans.scrape.cleaning import (
    film_field,
    film_pages,
    deduplicate_films,
    read_pages,
    scraped_cells,
    parse_film_pages,
)
from reelstitch.plans.scrape.deliveries import read_delivered_pages
from reelstitch.workspace import materialize

PREVIEW_ROWS = 5


def compute_key_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare how often each key occurs in two sets of records."""
    # Append a null sentinel key to each record to get the total record count in the same pass.
    keys = explode(array_append(map_keys("record"), None)).alias("field_name")
    is_later = col("is_later")
    counts = materialize(
        before.select(keys, lit(False).alias("is_later"))
        .unionByName(after.select(keys, lit(True).alias("is_later")))
        .groupBy("field_name")
        .agg(count_if(~is_later).alias("n_before"), count_if(is_later).alias("n_after"))
    )
    n_before = col("n_before")
    n_after = col("n_after")
    return counts.dropna(subset=["field_name"]).withColumns(
        {
            "share_before": try_divide(n_before, counts.agg(F.max(n_before)).scalar()),
            "share_after": try_divide(n_after, counts.agg(F.max(n_after)).scalar()),
            "drift": when(n_before == 0, "new")
            .when(n_after == 0, "gone")
            .otherwise("both"),
        }
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw scrape's schema: each key's first-seen order and counts by value type."""
    return profile_keys(read_pages(spark, data_dir), "record_pos").select(
        "field_name",
        "key_order",
        col("first_position").alias("first_record_pos"),
        "n_records",
        "n_string",
        "n_list",
        "n_null",
        "n_other",
    )


def preview_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few well-formed pages in scrape order."""
    summaries = (
        read_pages(spark, data_dir)
        .filter(col("record").isNotNull())
        .select(
            "record_pos",
            cell_text(get_cell("url")).alias("url"),
            cell_text(get_cell("title")).alias("title"),
            size("record").alias("n_keys"),
            "record_json",
        )
    )
    return take_first_rows(summaries, "record_pos", PREVIEW_ROWS)


def audit_non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list or numeric box office cells in deduplicated films; these need flattening."""
    box_office = film_field("Box office")
    cells = film_pages(read_pages(spark, data_dir)).select(
        "record_pos",
        "imdb_id",
        cell_kind(box_office).alias("cell_kind"),
        size(cell_items(box_office)).alias("n_items"),
        cell_text(box_office).alias("cell_text"),
    )
    return deduplicate_films(cells).filter(col("cell_kind") != "string")


def audit_unmatched_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money cells in deduplicated films that match no known dollar format.

    Budgets are checked after their ranges are collapsed; box office cells are checked as scraped.
    """
    texts = film_pages(read_pages(spark, data_dir)).select(
        "record_pos",
        "imdb_id",
        cell_text(film_field("Box office")).alias("Box office"),
        collapse_money_ranges(cell_text(film_field("Budget"))).alias("Budget"),
    )
    money_text = col("tested_text")
    return (
        deduplicate_films(texts)
        .unpivot(["record_pos", "imdb_id"], None, "field_name", "tested_text")
        .filter(money_text.isNotNull() & extract_money_token(money_text).isNull())
        .select("record_pos", "field_name", "imdb_id", "tested_text")
    )


def scraped_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in later scrapes: film page keys added, removed or changing frequency."""
    incremental = read_delivered_pages(spark, data_dir).accepted
    return compute_key_drift(
        film_pages(read_pages(spark, data_dir)), film_pages(incremental)
    )


def text_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group money, date and duration text by format pattern, and count parse failures."""
    fields = {
        key: {
            "text": cell_text(film_field(key)),
            "is_lost": col(name) == 0 if name == "running_time" else col(name).isNull(),
        }
        for name, key in rules.SCRAPED_PARSED_COLUMNS.items()
    }
    return (
        parse_film_pages(
            read_pages(spark, data_dir), list(rules.SCRAPED_PARSED_COLUMNS)
        )
        .select("record_pos", explode_labelled_rows("field_name", fields))
        .dropna(subset=["text"])
        .groupBy("field_name", text_shape(col("text")).alias("text_shape"))
        .agg(
            count("*").alias("n_cells"),
            count_if("is_lost").alias("n_unparsed"),
            F.min("record_pos").alias("first_record_pos"),
        )
    )


def synonym_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values discarded because a higher-priority synonym key has a conflicting value."""
    candidates = col("rivals")
    discarded_text = col("lost_text")
    return (
        collect_synonym_candidates(
            film_pages(read_pages(spark, data_dir)), rules.KEY_SYNONYMS
        )
        .withColumn("kept", candidates[0])
        .withColumn("lost", explode(candidates))
        .filter(col("lost.key") != col("kept.key"))
        .select(
            "record_pos",
            col("lost.key").alias("lost_key"),
            "field_name",
            cell_text(col("lost.cell")).alias("lost_text"),
            col("kept.key").alias("kept_key"),
            cell_text(col("kept.cell")).alias("kept_text"),
        )
        .filter(
            discarded_text.isNotNull() & ~discarded_text.eqNullSafe(col("kept_text"))
        )
    )


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title ids shared by different pages because of incorrect links or truncated ids."""
    full_id = extract_identifier(
        cell_text(get_cell(rules.LINK_KEY)), FULL_TITLE_ID_PATTERN
    )
    return (
        film_pages(read_pages(spark, data_dir))
        .dropna(subset=["imdb_id"])
        .groupBy("imdb_id")
        .agg(
            sort_array(collect_set(full_id)).alias("full_ids"),
            count_distinct(cell_text(get_cell("url"))).alias("n_urls"),
            count("*").alias("n_records"),
            F.min("record_pos").alias("kept_record_pos"),
        )
        .filter((size("full_ids") > 1) | (col("n_urls") > 1))
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's cardinality, to distinguish identifiers from categorical fields."""
    text = col("cell_text")
    return (
        scraped_cells(spark, data_dir)
        .groupBy("field_name")
        .agg(
            count("*").alias("n_cells"),
            F.max(length(text)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(text)).alias("approx_values"),
        )
    )
