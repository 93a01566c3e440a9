"""Clean semi-structured scraped pages into one typed row per film.

The steps are: filter out non-film pages, extract the title id, deduplicate to the first page per
id, merge key synonyms, and parse money, dates and running times.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    parse_json,
    size,
    sort_array,
    to_variant_object,
    transform,
    transform_values,
    when,
)

from reelstitch import film_rules as rules
from reelstitch.functions.cells import cell_items, cell_kind, cell_text, string_value
from reelstitch.functions.identifiers import extract_identifier
from reelstitch.operators import normalize
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.records import (
    NULL_RATIO_THRESHOLD,
    get_cell,
    get_dense_keys,
    explode_cells,
    filter_key_presence,
    move_keys_to_map,
    has_any_key,
    merge_synonyms,
    profile_nulls,
    records_to_table,
    collect_synonym_candidates,
    spellings,
)
from reelstitch.sources.json_records import parse_cells, parse_records
from reelstitch.sources.store import Table, TableStore
from reelstitch.sources.tables import read_table, repartition_if_few_files
from reelstitch.workspace import materialize

FIELD_KEYS = (
    rules.SCRAPED_TEXT_COLUMNS
    | rules.SCRAPED_PARSED_COLUMNS
    | rules.SCRAPED_LIST_COLUMNS
)
FIXED_COLUMNS = ("record_pos", "imdb_id", *FIELD_KEYS)

PRUNED_FILMS = Table("pruned_films")
CLEAN_FILMS = Table("clean_films")

_FILTER_FIELDS = {
    "director": rules.DIRECTOR_KEYS,
    "imdb_link": (rules.LINK_KEY,),
    "episodes": (rules.SERIES_KEY,),
}
_DERIVED_KEYS = ("imdb_id", "alt_titles")
_PARSERS = {
    "box_office": normalize.normalize_money,
    "budget": partial(normalize.normalize_money, strip_citations=True),
    "release_date": normalize.normalize_dates,
    "running_time": normalize.normalize_durations,
}


def read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every scraped page as its ``record_pos`` and unparsed ``record_json``."""
    return repartition_if_few_files(
        read_table(spark, data_dir, "scraped_films"), "record_pos"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scraped pages and parse all keys into ``record``, which is null for malformed JSON."""
    return parse_records(read_raw_pages(spark, data_dir), "record_json")


def film_field(key: str) -> Column:
    """Return a page's cell for a canonical key, using the highest-priority synonym present."""
    return get_cell(*spellings(key, rules.KEY_SYNONYMS))


def _extract_title_id(link: Column) -> Column:
    return extract_identifier(string_value(link))


def film_pages(pages: DataFrame) -> DataFrame:
    """Filter to film pages and add the ``imdb_id`` extracted from each page's link."""
    films = filter_key_presence(
        pages,
        any_of=rules.DIRECTOR_KEYS,
        all_of=[rules.LINK_KEY],
        none_of=[rules.SERIES_KEY],
    )
    return films.withColumn("imdb_id", _extract_title_id(get_cell(rules.LINK_KEY)))


def deduplicate_films(films: DataFrame) -> DataFrame:
    """Keep the first row per title id; all rows with a null id are treated as one film."""
    return dedup_keep_first(films, ["imdb_id"], ["record_pos"])


def parse_film_pages(
    pages: DataFrame, columns: Sequence[str] = tuple(FIELD_KEYS)
) -> DataFrame:
    """Filter like `film_pages` and parse `columns` into strings, lists, numbers and dates.

    If there is no ``record`` column, only the required keys are parsed from the JSON.
    """
    fields = {name: spellings(FIELD_KEYS[name], rules.KEY_SYNONYMS) for name in columns}
    fields = _FILTER_FIELDS | fields
    if "record" in pages.columns:
        cells = pages.withColumns(
            {name: get_cell(*keys) for name, keys in fields.items()}
        )
    else:
        cells = parse_cells(pages, "record_json", fields)

    is_film = isnotnull("director") & isnotnull("imdb_link") & isnull("episodes")
    converters = dict.fromkeys(rules.SCRAPED_LIST_COLUMNS, cell_items)
    typed = cells.filter(is_film).select(
        *pages.columns,
        _extract_title_id(col("imdb_link")).alias("imdb_id"),
        *(converters.get(name, cell_text)(col(name)).alias(name) for name in columns),
    )
    for name in columns:
        if name in _PARSERS:
            typed = _PARSERS[name](typed, name)
    return typed


def clean_films(pages: DataFrame) -> DataFrame:
    """Return one typed row per film from raw or parsed pages with a sortable ``record_pos``.

    Parsing runs before deduplication, so only the required columns are shuffled.
    """
    return deduplicate_films(parse_film_pages(pages).drop("record", "record_json"))


def canonicalize_records(films: DataFrame) -> DataFrame:
    """Merge key synonyms in each film's record, add its id and nest its alternate titles."""
    with_alt_titles = move_keys_to_map(films, rules.ALTERNATE_TITLE_KEYS, "alt_titles")
    derived_fields = create_map(
        lit("imdb_id"),
        coalesce(col("imdb_id").cast("variant"), parse_json(lit("null"))),
        lit("alt_titles"),
        coalesce(to_variant_object("alt_titles"), get_cell("alt_titles")),
    )
    record = map_concat(
        map_filter("record", lambda key, _: ~key.isin(*_DERIVED_KEYS)),
        map_filter(derived_fields, lambda _, value: value.isNotNull()),
    )
    return merge_synonyms(with_alt_titles, rules.KEY_SYNONYMS).withColumn(
        "record", record
    )


def _flatten_records(films: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten canonical records to a column per key; alternate titles become (key, value) pairs."""
    table = records_to_table(films, [key for key in keys if key not in _DERIVED_KEYS])
    if "alt_titles" not in keys:
        return table.drop("alt_titles")
    titles = transform_values("alt_titles", lambda _, title: cell_text(title))
    return table.withColumn("alt_titles", sort_array(map_entries(titles)))


def _materialize_deduplicated_records(films: DataFrame) -> DataFrame:
    """Materialize the canonical record of each film's first page, so deduplication runs once."""
    return materialize(
        canonicalize_records(deduplicate_films(films.drop("record_json")))
    )


def prune_films(
    pages: DataFrame, null_ratio: float = NULL_RATIO_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated films without sparse columns, along with the null counts per key.

    A column is sparse if its share of nulls reaches `null_ratio`. The output schema depends on the
    data, so this triggers a Spark job to determine it.
    """
    films = film_pages(pages)
    records = _materialize_deduplicated_records(films)
    profile = materialize(
        profile_nulls(records, canonicalize_records(films), null_ratio)
    )
    dense_keys = get_dense_keys(profile)
    return (
        _flatten_records(
            records if "imdb_id" in dense_keys else records.drop("imdb_id"), dense_keys
        ),
        profile,
    )


def get_records_and_dense_keys(
    pages: DataFrame, null_ratio: float = NULL_RATIO_THRESHOLD
) -> tuple[DataFrame, list[str]]:
    """Return the deduplicated canonical film records and the keys retained after pruning."""
    records = _materialize_deduplicated_records(film_pages(pages))
    return records, get_dense_keys(profile_nulls(records, null_ratio=null_ratio))


def parse_and_flatten_records(
    records: DataFrame, typed_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Parse `typed_columns` from canonical records and flatten each of `keys` into a column."""
    return _flatten_records(
        parse_film_pages(records.drop("imdb_id"), typed_columns), keys
    )


def clean_films_with_extra_columns(
    pages: DataFrame, null_ratio: float = NULL_RATIO_THRESHOLD
) -> DataFrame:
    """Return `clean_films` plus the other `prune_films` columns, except raw money and runtime."""
    records, dense_keys = get_records_and_dense_keys(pages, null_ratio)
    replaced_keys = set(FIELD_KEYS.values()) - {"Release date"}
    return parse_and_flatten_records(
        records, FIELD_KEYS, [key for key in dense_keys if key not in replaced_keys]
    )


def read_clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `clean_scraped_records` as a lazy plan for downstream jobs."""
    return clean_films(read_raw_pages(spark, data_dir))


def scraped_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell of every page, as a list of items and as flattened text."""
    value = col("cell")
    cells = explode_cells(read_pages(spark, data_dir)).filter(~is_variant_null(value))
    return cells.select(
        "record_pos",
        "field_name",
        cell_kind(value).alias("cell_kind"),
        cell_items(value).alias("cell_items"),
        cell_text(value).alias("cell_text"),
    )


def screen_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each page as a film or with its first rejection reason."""
    classification = (
        when(col("record").isNull(), "malformed")
        .when(~has_any_key(*rules.DIRECTOR_KEYS), "no_director")
        .when(~has_any_key(rules.LINK_KEY), "no_link")
        .when(has_any_key(rules.SERIES_KEY), "series")
        .otherwise("film")
    )
    return read_pages(spark, data_dir).select(
        "record_pos", classification.alias("verdict")
    )


def fold_alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each film page's titles in other languages, sorted by key."""
    films = film_pages(read_pages(spark, data_dir))
    titles = col("alt_titles")
    keys = sort_array(map_keys(titles))
    return move_keys_to_map(films, rules.ALTERNATE_TITLE_KEYS, "alt_titles").select(
        "record_pos",
        keys.alias("alt_keys"),
        transform(keys, lambda key: cell_text(titles[key])).alias("alt_titles"),
        size("record").alias("n_other_keys"),
    )


def merge_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority key and its items for each film page and field with synonyms."""
    preferred = col("rivals")[0]
    return collect_synonym_candidates(
        film_pages(read_pages(spark, data_dir)), rules.KEY_SYNONYMS
    ).select(
        "record_pos",
        "field_name",
        preferred["key"].alias("source_key"),
        cell_items(preferred["cell"]).alias("cell_items"),
    )


def first_record_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page's position and the page count for each title id."""
    return (
        parse_film_pages(read_raw_pages(spark, data_dir), columns=[])
        .groupBy("imdb_id")
        .agg(F.min("record_pos").alias("record_pos"), count("*").alias("n_records"))
        .select("record_pos", "imdb_id", "n_records")
    )


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the films as a wide table without sparse columns, and return null counts per key."""
    wide_films, profile = prune_films(read_pages(spark, data_dir))
    TableStore(spark, output_dir).commit(replace={PRUNED_FILMS: wide_films})
    return profile


def pruned_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated films as a wide table of unparsed values, without sparse columns."""
    wide_films, _ = prune_films(read_pages(spark, data_dir))
    return wide_films


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film page's box office and budget into dollar amounts."""
    films = parse_film_pages(read_raw_pages(spark, data_dir), ["box_office", "budget"])
    return films.select("record_pos", "box_office", "budget")


def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film page's release date and report its source format."""
    texts = film_pages(read_pages(spark, data_dir)).select(
        "record_pos", cell_text(film_field("Release date")).alias("release_date")
    )
    return normalize.normalize_dates(texts, "release_date", form_column="date_form")


def normalize_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film page's running time into minutes."""
    films = parse_film_pages(read_raw_pages(spark, data_dir), ["running_time"])
    return films.select("record_pos", "running_time")


def clean_scraped_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full cleaned table of scraped films, and return its fixed columns."""
    films = wide_scraped_films(spark, data_dir)
    return (
        TableStore(spark, output_dir).publish(CLEAN_FILMS, films).select(*FIXED_COLUMNS)
    )


def wide_scraped_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full cleaned table: fixed columns, alternate titles and all other dense keys."""
    return clean_films_with_extra_columns(read_pages(spark, data_dir))
