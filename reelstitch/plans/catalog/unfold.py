"""Explode the catalogue's arrays and serialized lists into credit, attribute and title rows.

Items are deduplicated within each film's arrays to avoid a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    inline,
    map_concat,
    sort_array,
    struct,
    transform,
    transform_values,
)

from reelstitch.film_rules import ALTERNATE_TITLE_KEYS
from reelstitch.functions.cells import cell_items
from reelstitch.functions.text import entry_names, trim_white_space
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.records import move_keys_to_map
from reelstitch.operators.tables import explode_labelled_rows
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.scrape.cleaning import film_pages, deduplicate_films, read_pages

CREDIT_ROLES = (
    "director",
    "writers",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)
ATTRIBUTES = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)


def _is_person(item: Column) -> Column:
    """Check that a trimmed credit is a name, not empty or a note such as "[1]" or "(voice)"."""
    return item.rlike(r"^[^\[(]")


def _explode_distinct(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    """Explode an array column into one row per distinct item, with its first 1-based position."""
    sorted_entries = col("_ordered")

    def with_position(item: Column, index: Column) -> Column:
        return struct(item.alias(array_col), (index + 1).alias(position_col))

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return ~entry[array_col].eqNullSafe(get(sorted_entries, index - 1)[array_col])

    return (
        df.withColumn("_ordered", sort_array(transform(array_col, with_position)))
        .drop(array_col)
        .select("*", inline(F.filter(sorted_entries, is_first_occurrence)))
        .drop("_ordered")
    )


def credited_people(*roles: str) -> Column:
    """Return the distinct people credited on a film in any of the given roles."""
    items = concat(*(coalesce(role, array()) for role in roles))
    return array_distinct(F.filter(transform(items, trim_white_space), _is_person))


def distinct_genres() -> Column:
    """Return a film's distinct genres."""
    return array_distinct(entry_names(col("genres")))


def first_attribute_name(attribute: str) -> Column:
    """Return the first name in a film attribute, such as its main genre, or null if none."""
    return get(entry_names(col(attribute)), 0)


def explode_credits(films: DataFrame, roles: Sequence[str] = CREDIT_ROLES) -> DataFrame:
    """Return one row per film, role and person, with the person's first billing position."""
    role_cols = {role: {"person": col(role)} for role in roles}
    by_role = films.select("kaggle_id", explode_labelled_rows("credit_role", role_cols))
    trimmed = by_role.withColumn("person", transform("person", trim_white_space))
    return _explode_distinct(trimmed, "person", "billing").filter(
        _is_person(col("person"))
    )


def explode_attributes(films: DataFrame) -> DataFrame:
    """Return one row per film, attribute and name, with the name's first position in the list."""
    unpivoted = films.unpivot(
        "kaggle_id", list(ATTRIBUTES), "attribute_name", "entry_name"
    )
    parsed = unpivoted.withColumn("entry_name", entry_names(col("entry_name")))
    return _explode_distinct(parsed, "entry_name", "entry_no")


def explode_titles(films: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per film, title kind and title, from the catalogue and the film's page."""
    with_titles = move_keys_to_map(film_pages(pages), ALTERNATE_TITLE_KEYS, "titles")
    title_arrays = transform_values("titles", lambda _, title: cell_items(title))
    scraped = deduplicate_films(
        with_titles.select("record_pos", "imdb_id", title_arrays.alias("titles"))
    )
    catalog_titles = expr(
        "map('title', array(title), 'original_title', array(original_title))"
    )
    all_titles = coalesce(map_concat(catalog_titles, "titles"), catalog_titles)
    distinct_titles = array_distinct(transform("items", trim_white_space))
    return (
        lookup_join(films, scraped.hint("merge"), ["imdb_id"])
        .select("kaggle_id", explode(all_titles).alias("title_kind", "items"))
        .select("kaggle_id", "title_kind", explode(distinct_titles).alias("title"))
        .filter(col("title") != "")
    )


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people credited on each catalogue film, with their roles."""
    return explode_credits(read_films(spark, data_dir))


def film_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres, companies, countries, languages and collection of each catalogue film."""
    return explode_attributes(read_films(spark, data_dir))


def film_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every known title of each catalogue film, for multilingual search."""
    return explode_titles(read_films(spark, data_dir), read_pages(spark, data_dir))
