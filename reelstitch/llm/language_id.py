"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a language or document in descending frequency. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    lower,
    regexp_replace,
    row_number,
    when,
)

from reelstitch.llm.arrays import iter_blocks, concat_ranges
from reelstitch.llm.corpus import text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Profiles are sent to every task, so the number of languages is capped.
MAX_LANGUAGES = 1000

_TRAINING_BLOCK_BYTES = 1 << 21

# 32-bit golden ratio constant used to hash n-grams.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_alphabetic_text() -> Column:
    """Return the text's alphabetic words as lowercase UTF-8, or empty if it has no letters."""
    words = regexp_replace(lower(text_or_empty()), r"[^a-z \p{L}\p{M}]+", " ")
    return when(text_or_empty().rlike(r"\p{L}"), words).otherwise("").cast("binary")


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct n-gram hashes and counts, padding each word with a space on both sides."""
    padded = b" ".join([b"", *text.split(), b""]).decode()
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    ngrams = code_points
    ngrams_by_length = [code_points[in_word]]
    is_single_word = np.ones(len(code_points) - 1, bool)
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] * _HASH_MULTIPLIER + code_points[offset:]
        ngrams_by_length.append(ngrams[is_single_word])
        is_single_word = is_single_word[:-1] & in_word[offset:-1]
    return np.unique(np.concatenate(ngrams_by_length), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """All profiles as parallel arrays (``grams``, ``owners``, ``ranks``), sorted by n-gram hash."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def closest(self, text: bytes) -> tuple[str, float]:
        """Return the closest language and its score, ``1 - distance / max_distance``."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        profile = np.sort((-counts << 32) | ngrams)[:DOCUMENT_PROFILE_SIZE].astype(
            np.uint32
        )
        starts = np.searchsorted(self.grams, profile)
        n_matches = np.searchsorted(self.grams, profile, "right") - starts
        indices = concat_ranges(starts, n_matches)
        rank_distances = np.abs(
            self.ranks[indices] - np.repeat(np.arange(len(profile)), n_matches)
        )
        # An n-gram missing from a language's profile gets the maximum distance: the profile size.
        similarities = LANGUAGE_PROFILE_SIZE - rank_distances
        scores = np.bincount(self.owners[indices], similarities, len(self.languages))
        best = scores.argmax()
        return self.languages[best], scores[best] / (
            len(profile) * LANGUAGE_PROFILE_SIZE
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _TRAINING_BLOCK_BYTES):
        texts_by_language = defaultdict(list)
        for language, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            ngrams, counts = count_ngrams(b" ".join(texts))
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "gram": ngrams.astype(np.int64), "n": counts}
            )


def fit_language_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Fit an n-gram profile per language, ignoring rows that lack ``text`` or ``lang``."""
    texts = labelled_docs.filter(col("lang").isNotNull())
    texts = texts.select(
        col("lang").cast("string"), _extract_alphabetic_text().alias("text")
    )
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams = totals.withColumn("place", rank).filter(
        col("place") <= LANGUAGE_PROFILE_SIZE
    )
    max_entries = MAX_LANGUAGES * LANGUAGE_PROFILE_SIZE
    entries = top_ngrams.orderBy("gram").limit(max_entries + 1).toArrow()
    if len(entries) > max_entries:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot hold languages"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy().astype(np.uint32)
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, language_indices, ranks)


def predict_language(profiles: LanguageProfiles) -> Column:
    """Return a (``lang_pred``, ``score``) struct column computed from each row's full ``text``.

    The score ranges from 0 (no known n-grams) to 1 (all ranks match). The result is ``und`` with
    score 0 if the text is null or has no letters, or if `profiles` is empty. Ties go to the first
    language in code point order. Rows are classified independently, so duplicates, IDs and other
    columns do not affect the result.
    """
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @arrow_udf("lang_pred string, score double")
    def closest_language(texts: pa.Array) -> pa.Array:
        return pa.array([profiles.closest(text.as_py()) for text in texts], result_type)

    return closest_language(_extract_alphabetic_text())


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float
) -> DataFrame:
    """Keep rows scoring above `min_score`, or rows containing letters if `profiles` is empty."""
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(predict_language(profiles)["score"] > min_score)
