"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the full output of the previous one. All stages preserve the input columns, and
the last also adds ``copy_no``. Every stage handles nulls in any column, text of any length,
duplicate rows, extra columns with any name, and empty input, which produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from reelstitch.llm.corpus import checkpoint, read_benchmark, read_documents
from reelstitch.llm.decontamination import drop_contaminated
from reelstitch.llm.language_id import filter_known_languages, fit_language_profiles
from reelstitch.llm.line_dedup import dedup_lines
from reelstitch.llm.mixing import apply_mixture
from reelstitch.llm.near_dedup import drop_near_duplicates
from reelstitch.llm.queries import plan_standard_mixture

MIN_LANGUAGE_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language."""
    return filter_known_languages(docs, fit_language_profiles(docs), MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keep first), update ``n_chars`` and drop emptied documents."""
    original = struct("*").withField("text", lit("")).alias("original")
    deduped = dedup_lines(docs.select("doc_id", "text", original))
    row = col("original").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return deduped.filter(~col("emptied")).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return apply_mixture(docs, plan_standard_mixture(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), docs)
    return docs
