"""Corpus table readers and the document identity rules shared by all operators.

A document is identified by its ``doc_id`` and ``text``. Rows that match on both are duplicates.
Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text, so results
never depend on input row order.

Operators that return the caller's columns pack them into a struct during processing to avoid name
collisions. A result column replaces any input column of the same name.
"""

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    regexp_replace,
    struct,
    xxhash64,
    zeroifnull,
)

from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.session import session_settings
from reelstitch.workspace import materialize_and_release

DOC_KEY = ("doc_rank", "doc_hash")
MAX_DOC_RANK = 2**63 - 1

# A hash table of this many ids takes about 100 MB.
MAX_BROADCAST_IDS = 2_000_000

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes() -> Column:
    """Encode ``text`` as UTF-8, treating null as an empty string."""
    return text_or_empty().cast("binary")


def normalize_words(text: Column) -> Column:
    """Lowercase text and replace all but letters, combining marks and digits with spaces."""
    # Explicitly listed characters compile to a bit set, so most text skips the Unicode classes.
    # Java's lookbehind steps by code point only if it contains a character outside the BMP.
    non_word_pattern = f"[^{ascii_lowercase} ](?<![\U00010000" + r"\p{L}\p{M}\p{N}])"
    return regexp_replace(lower(text), non_word_pattern, " ")


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold from the CRC32 of ``doc_id``; null ids go to fold 0."""
    return zeroifnull(crc32(col("doc_id").cast("string").cast("binary")) % n_folds)


def _doc_rank() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_RANK))


def doc_key() -> list[Column]:
    """Return the non-null `DOC_KEY` columns that identify and order documents."""
    content_hash = xxhash64(col("doc_id").isNull(), text_or_empty())
    return [_doc_rank().alias("doc_rank"), content_hash.alias("doc_hash")]


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and pack all input columns into a ``row`` struct."""
    return docs.select(*doc_key(), struct("*").alias("row"))


def prefilter_documents(docs: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, prefiltered to the ``doc_rank`` values in `target_keys`.

    This avoids shuffling unneeded texts in the join that must follow. `target_keys` is counted
    first, so it should be materialized. If it is too large to broadcast, all documents are returned.
    """
    texts = docs.select("doc_id", "text")
    if target_keys.count() > MAX_BROADCAST_IDS:
        return texts
    ranks = broadcast(target_keys.select("doc_rank"))
    return texts.join(ranks, _doc_rank() == col("doc_rank"), "left_semi")


def dedup_packed_rows(packed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate `pack_rows` output by key, keeping the row whose non-text columns sort first."""
    tie_breaker = col("row").dropFields("text").cast("string")
    return dedup_keep_first(packed_df, [*DOC_KEY, *extra_keys], [tie_breaker])


def checkpoint(table: DataFrame, *replaced: DataFrame) -> DataFrame:
    """Write a table to shared storage, then release its shuffle files and the tables it replaces.

    Spark would otherwise keep the shuffle files of completed steps, several of which are as large
    as the corpus, until the next garbage collection.
    """
    with session_settings(table.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_release(table, *replaced)
