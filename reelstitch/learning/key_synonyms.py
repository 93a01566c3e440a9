"""Suggest mappings from unknown keys in later scrapes to known fields.

The hand-written rules supply the training labels: each known key is compared with the other keys
of its own field (positive examples) and with those of all other fields (negative examples).
"""

import locale

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    sqrt,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelstitch import film_rules as rules
from reelstitch.functions.cells import cell_items
from reelstitch.functions.text import plain_title, text_shape
from reelstitch.learning.training import fit_match_probability
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.records import explode_cells, spellings
from reelstitch.plans.scrape.cleaning import FIELD_KEYS, film_pages, read_pages
from reelstitch.plans.scrape.deliveries import read_delivered_pages
from reelstitch.workspace import materialize

MATCH_THRESHOLD = 0.5

_FEATURE_COLUMNS = ("name_similarity", "value_similarity", "names_a_language")

KEY_TO_FIELD = {
    **{
        key: field
        for field in FIELD_KEYS.values()
        for key in spellings(field, rules.KEY_SYNONYMS)
    },
    **dict.fromkeys(rules.ALTERNATE_TITLE_KEYS, "alt_titles"),
}

# Language names such as "greek" from the standard library's locale aliases, excluding codes.
_LANGUAGES = sorted(
    name for name in locale.locale_alias if name.isalpha() and len(name) > 3
)


def _name_similarity(left: Column, right: Column) -> Column:
    a, b = plain_title(left), plain_title(right)
    return zeroifnull(1 - levenshtein(a, b) / greatest(length(a), length(b)))


def _compute_value_similarities(pages: DataFrame) -> DataFrame:
    """Compute the Bhattacharyya coefficient of value distributions per (key, known key) pair."""
    counts = materialize(
        explode_cells(pages)
        .select("field_name", explode(cell_items(col("cell"))).alias("item"))
        .groupBy("field_name", xxhash64(text_shape(col("item"))).alias("shape"))
        .count()
    )
    totals = counts.groupBy("field_name").agg(F.sum("count").alias("total"))
    profiles = lookup_join(counts, totals, ["field_name"]).select(
        "field_name", "shape", sqrt(col("count") / col("total")).alias("weight")
    )
    # Join fan-out is bounded: each shape matches at most one row per known key.
    known_profiles = profiles.filter(col("field_name").isin(*KEY_TO_FIELD)).toDF(
        "spelling", "shape", "known"
    )
    return (
        profiles.join(known_profiles, "shape")
        .groupBy("field_name", "spelling")
        .agg(F.sum(col("weight") * col("known")).alias("value_similarity"))
    )


def _build_candidates(pages: DataFrame) -> DataFrame:
    """Build features per (key, field) pair. The ``is_right`` label is null for unknown keys."""
    key = col("field_name")
    known_key = col("spelling")
    field_map = map_from_arrays(
        lit(list(KEY_TO_FIELD)), lit(list(KEY_TO_FIELD.values()))
    )
    both_languages = lower(key).isin(_LANGUAGES) & lower(known_key).isin(_LANGUAGES)
    return (
        explode_cells(pages)
        .groupBy(key)
        .agg(count_if("is_later").alias("n_records"))
        .select("*", explode(field_map).alias("spelling", "field"))
        .filter(key != known_key)
        .join(_compute_value_similarities(pages), ["field_name", "spelling"], "left")
        .groupBy(key, "n_records", "field")
        .agg(
            F.max(_name_similarity(key, known_key)).alias("name_similarity"),
            F.max(zeroifnull("value_similarity")).alias("value_similarity"),
            F.max(both_languages.cast("int")).alias("names_a_language"),
        )
        .withColumn("is_right", try_element_at(field_map, key) == col("field"))
    )


def suggest_synonyms(existing_pages: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Suggest the most likely field for each key in ``new_pages`` that the rules do not cover.

    ``suggested_field`` is a canonical key or ``alt_titles``, or null below ``MATCH_THRESHOLD``.
    """
    pages = existing_pages.select("record", lit(False)).union(
        new_pages.select("record", lit(True))
    )
    candidates = materialize(_build_candidates(pages.toDF("record", "is_later")))
    label = col("is_right")
    confidence = fit_match_probability(
        candidates.filter(label.isNotNull()), _FEATURE_COLUMNS, label
    )
    unlabelled = candidates.filter(label.isNull() & (col("n_records") > 0))
    scored = unlabelled.withColumn("confidence", confidence)
    best_matches = dedup_keep_first(
        scored, ["field_name"], [desc("confidence"), "field"]
    )
    suggestion = when(col("confidence") >= MATCH_THRESHOLD, col("field")).alias(
        "suggested_field"
    )
    return best_matches.select(
        "field_name", "n_records", suggestion, "confidence", *_FEATURE_COLUMNS
    )


def suggest_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonym rules for new keys found in later scrapes."""
    new_pages = read_delivered_pages(spark, data_dir).accepted
    return suggest_synonyms(
        film_pages(read_pages(spark, data_dir)), film_pages(new_pages)
    )
