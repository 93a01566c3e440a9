"""Queries that run each corpus operator on a data directory's tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from reelstitch.llm.corpus import assign_fold, read_benchmark, read_documents
from reelstitch.llm.decontamination import find_contamination
from reelstitch.llm.exact_dedup import find_exact_duplicates
from reelstitch.llm.language_id import fit_language_profiles, predict_language
from reelstitch.llm.language_model import LanguageModel
from reelstitch.llm.line_dedup import dedup_lines
from reelstitch.llm.mixing import plan_mixture, cyclic_weights
from reelstitch.llm.near_dedup import find_near_duplicate_groups
from reelstitch.llm.secret_scan import (
    MODEL_KIND,
    SECRET_RULES,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from reelstitch.llm.substring_dedup import remove_repeated_bytes
from reelstitch.llm.token_counts import count_tokens

TOKENIZER_FILE = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_SHARE = 1.5
MAX_COPIES = 2

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY normalised ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _total_span_length(spans_col: str) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 75% on five-word shingles."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document overlaps, allowing for word substitutions."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        "item_ids",
        _total_span_length("spans").alias("n_overlap_words"),
        "spans",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""
    docs = _read_texts(spark, data_dir)
    scanned = find_secrets(docs, RandomnessModel.train(generate_labelled_samples(docs)))

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != MODEL_KIND)
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in SECRET_RULES),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(MODEL_KIND),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by deduplicating 100-byte substrings."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), width=100).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on an 80% split."""
    docs = _read_texts(spark, data_dir)
    is_held_out = assign_fold(5) == 1
    model = LanguageModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, treating half the corpus as history and half as a new batch."""
    docs = _read_texts(spark, data_dir)
    is_new = assign_fold(2) == 1
    duplicate_groups = find_exact_duplicates(
        docs.filter(is_new), history=docs.filter(~is_new)
    )
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = assign_fold(3) == 1
    prediction = predict_language(fit_language_profiles(docs.filter(~is_held_out)))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from every document."""
    deduplicated = dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens. `tokenizer_dir` defaults to ``$TOKENIZER_DIR``."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(_read_texts(spark, data_dir), model_path).select(
        "doc_id", "n_tokens"
    )


def plan_standard_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture 1.5 times the corpus size, with at most two copies per document."""
    return plan_mixture(docs, cyclic_weights(SOURCE_WEIGHTS), MIXTURE_SHARE, MAX_COPIES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mixture."""
    plan = plan_standard_mixture(read_documents(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
