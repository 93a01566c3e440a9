"""Operators on semi-structured records, stored in a ``record`` column that maps keys to cells.

Keys stay in the map because they may contain dots, have trailing spaces or differ only by case,
all of which Spark handles poorly in column names. This also avoids schema inference.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    inline,
    is_variant_null,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from reelstitch.functions.cells import cell_items, cell_kind
from reelstitch.operators.ordering import scan_in_order, sum_preceding

Synonyms = Mapping[str, Sequence[str]]

# A column is dropped when at least this fraction of its rows is null.
NULL_RATIO_THRESHOLD = 0.9


def get_cell(*keys: str) -> Column:
    """Return the cell for the first of `keys` present in the record, even if it is JSON null."""
    record = col("record")
    return coalesce(*(record[key] for key in keys))


def spellings(key: str, synonyms: Synonyms) -> tuple[str, ...]:
    """Return a canonical key's synonyms followed by the key itself, highest priority first."""
    return (*synonyms.get(key, ()), key)


def has_any_key(*keys: str) -> Column:
    """Check whether the record contains any of `keys`, regardless of their values."""
    return get_cell(*keys).isNotNull()


def filter_key_presence(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records with at least one key in `any_of`, all in `all_of` and none in `none_of`."""
    conditions = [has_any_key(*any_of) if any_of else col("record").isNotNull()]
    conditions += [has_any_key(key) for key in all_of] + [
        ~has_any_key(key) for key in none_of
    ]
    return records.filter(reduce(operator.and_, conditions))


def move_keys_to_map(
    records: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Move keys out of each record into a map column, which is null if none are present."""
    extracted = map_filter("record", lambda key, _: key.isin(*keys))
    return records.withColumns(
        {
            output_column: when(size(extracted) > 0, extracted),
            "record": map_filter("record", lambda key, _: ~key.isin(*keys)),
        }
    )


def merge_synonyms(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Rewrite each record so that every field appears once, under its canonical key."""
    synonym_keys = [synonym for key in synonyms for synonym in spellings(key, synonyms)]
    other_fields = map_filter("record", lambda key, _: ~key.isin(*synonym_keys))
    canonical_fields = map_from_arrays(
        lit(list(synonyms)),
        array(*(get_cell(*spellings(key, synonyms)) for key in synonyms)),
    )
    present_fields = map_filter(canonical_fields, lambda _, value: value.isNotNull())
    return records.withColumn("record", map_concat(other_fields, present_fields))


def collect_synonym_candidates(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Return one row per record and canonical ``field_name`` present under any of its names.

    ``rivals`` lists the matching (key, cell) candidates, highest priority first.
    """
    record = col("record")

    def build_field(keys: Column) -> Column:
        cells = transform(
            keys, lambda key: struct(key.alias("key"), record[key].alias("cell"))
        )
        candidates = F.filter(cells, lambda candidate: candidate["cell"].isNotNull())
        return struct(
            element_at(keys, -1).alias("field_name"), candidates.alias("rivals")
        )

    fields = transform(
        lit([list(spellings(key, synonyms)) for key in synonyms]), build_field
    )
    return records.select("*", inline(fields)).filter(size("rivals") > 0).drop("record")


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode each record into one row per key, with the columns ``field_name`` and ``cell``."""
    return records.select("*", explode("record").alias("field_name", "cell")).drop(
        "record"
    )


def profile_keys(records: DataFrame, order_column: str) -> DataFrame:
    """Count each key's records by value type, and number the keys in first-seen order."""
    kind = col("kind")
    key_stats = (
        records.select(
            order_column, posexplode("record").alias("place", "field_name", "cell")
        )
        .withColumn("kind", cell_kind(col("cell")))
        .groupBy("field_name")
        .agg(
            F.min(order_column).alias("first_position"),
            min_by("place", order_column).alias("first_place"),
            F.count("*").alias("n_records"),
            count_if(kind == "string").alias("n_string"),
            count_if(kind == "list").alias("n_list"),
            count_if(kind.isNull()).alias("n_null"),
            count_if(kind == "other").alias("n_other"),
        )
    )
    first_seen_order = ["first_position", "first_place"]
    numbered = scan_in_order(
        key_stats, first_seen_order, key_order=sum_preceding(lit(1))
    )
    return numbered.withColumn("key_order", col("key_order") + 1).drop("first_place")


def profile_nulls(
    records: DataFrame,
    excluded: DataFrame | None = None,
    null_ratio: float = NULL_RATIO_THRESHOLD,
) -> DataFrame:
    """Count null or missing values per key, and flag keys below `null_ratio` as ``kept``.

    The records are read twice. `excluded` records contribute only their key names.
    """
    cells = explode_cells(records).select("field_name", "cell")
    if excluded is not None:
        key_names = excluded.select(explode(map_keys("record")).alias("field_name"))
        cells = cells.unionByName(key_names, allowMissingColumns=True)
    numerator, denominator = Fraction(null_ratio).limit_denominator().as_integer_ratio()
    is_populated = isnotnull("cell") & ~is_variant_null("cell")
    return (
        cells.groupBy(col("field_name").alias("column_name"))
        .agg(count_if(is_populated).alias("n_filled"))
        .withColumn("n_rows", records.agg(F.count("*")).scalar())
        .select(
            "column_name", "n_rows", (col("n_rows") - col("n_filled")).alias("n_null")
        )
        .withColumn("kept", denominator * col("n_null") < numerator * col("n_rows"))
    )


def get_dense_keys(profile: DataFrame) -> list[str]:
    """Return the sorted keys that `profile_nulls` flagged as ``kept``.

    At the default threshold each is populated in over 10% of records, so the result has fewer than
    ten times as many keys as an average record, however long the tail of rare keys grows.
    """
    return sorted(row.column_name for row in profile.filter("kept").collect())


def column_names(keys: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map each key to a column name, adding a numeric suffix on case-insensitive collisions."""
    used = {name.lower() for name in taken}
    names = {}
    for key in keys:
        candidates = (key if suffix == 1 else f"{key}_{suffix}" for suffix in count(1))
        names[key] = next(name for name in candidates if name.lower() not in used)
        used.add(names[key].lower())
    return names


def records_to_table(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten the record into one column of cell items per key; missing keys become null."""
    names = column_names(keys, taken=records.columns)
    columns = (cell_items(get_cell(key)).alias(name) for key, name in names.items())
    return records.select("*", *columns).drop("record")
