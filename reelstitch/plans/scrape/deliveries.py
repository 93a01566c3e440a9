"""Ingest incremental scrape deliveries, where each file contains one JSON array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    lit,
    map_keys,
    sort_array,
    struct,
)

from reelstitch.film_rules import SCRAPED_PARSED_COLUMNS
from reelstitch.functions.cells import cell_text
from reelstitch.operators.records import NULL_RATIO_THRESHOLD, get_cell
from reelstitch.operators.tables import quoted
from reelstitch.plans.scrape.cleaning import (
    get_records_and_dense_keys,
    parse_and_flatten_records,
)
from reelstitch.sources.json_records import split_json_arrays
from reelstitch.sources.quarantine import ValidationResult
from reelstitch.sources.store import Table, TableStore
from reelstitch.sources.tables import read_table
from reelstitch.workspace import materialize, scratch_scope

DELIVERED_FILMS = Table("delivered_films")
QUARANTINE = Table("scrape_files_quarantine")


def read_delivered_pages(spark: SparkSession, data_dir: str) -> ValidationResult:
    """Read pages from the ``scrape_files`` table. For a directory, use `scan_json_records`."""
    return split_json_arrays(read_table(spark, data_dir, "scrape_files"), "file_text")


def ingest_scrape_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per JSON object in the valid scrape files, with its position and all keys.

    Malformed files and non-object elements are quarantined with a rejection reason.
    """
    pages = read_delivered_pages(spark, data_dir).keeping_quarantine(
        "scrape_files", output_dir
    )
    return pages.select(
        "file_no",
        "element_no",
        "delivered_on",
        cell_text(get_cell("url")).alias("url"),
        cell_text(get_cell("title")).alias("title"),
        sort_array(map_keys("record")).alias("record_keys"),
        "record_json",
    )


def load_scrape_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    null_ratio: float = NULL_RATIO_THRESHOLD,
) -> DataFrame:
    """Write the films in the scrape files to a wide table and return them with a fixed schema.

    The table has the parsed monetary, date and runtime columns, plus a column for each other key
    whose null ratio is below `null_ratio`. Since those columns depend on the data, the result
    lists their names in ``column_names`` and their text values in ``cell_texts``.
    """
    store = TableStore(spark, output_dir)
    files = read_table(spark, data_dir, "scrape_files")
    with scratch_scope():
        pages, quarantined_df = split_json_arrays(files, "file_text", keep=materialize)
        position = struct("file_no", "element_no").alias("record_pos")
        records, dense_keys = get_records_and_dense_keys(
            pages.select(position, "record"), null_ratio
        )
        keys = [
            key
            for key in dense_keys
            if key not in ("Box office", "Budget", "Running time")
        ]
        wide_df = parse_and_flatten_records(records, list(SCRAPED_PARSED_COLUMNS), keys)
        store.commit(replace={DELIVERED_FILMS: wide_df, QUARANTINE: quarantined_df})

    cell_keys = [key for key in keys if key not in ("imdb_id", "alt_titles")]
    cell_cols = wide_df.columns[len(wide_df.columns) - len(cell_keys) :]
    alt_titles = col("alt_titles") if "alt_titles" in keys else lit(None)
    alt_titles = alt_titles.cast("array<struct<key: string, value: string>>")
    cell_texts = array(*(array_join(quoted(name), " ") for name in cell_cols))
    return store.read(DELIVERED_FILMS).select(
        "record_pos.*",
        "imdb_id",
        *SCRAPED_PARSED_COLUMNS,
        alt_titles["key"].alias("alt_keys"),
        alt_titles["value"].alias("alt_titles"),
        lit(cell_keys).cast("array<string>").alias("column_names"),
        cell_texts.cast("array<string>").alias("cell_texts"),
    )
