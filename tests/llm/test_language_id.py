import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import array, inline

from reelstitch.llm.language_id import (
    count_ngrams,
    filter_known_languages,
    fit_language_profiles,
    predict_language,
)
from reelstitch.llm.queries import document_languages
from tests.llm.corpora import make_documents


def collect_predictions(docs_df, profiles):
    return docs_df.select("text", inline(array(predict_language(profiles)))).collect()


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    rows = document_languages(spark, sample_dir).join(sample, "doc_id").collect()
    assert len(rows) == sample.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


@pytest.mark.parametrize("text", ["", "a", "banana  bandana é 言語"])
def test_counts_character_ngrams_of_padded_words(text):
    padded_words = [f" {word} " for word in text.split()]
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    assert sorted(count_ngrams(text.encode())[1]) == sorted(ngram_counts.values())


def test_scoring_and_tie_breaking(spark):
    rows = [
        (1, "aaa ab", "one", "s"),
        (2, "aaa ab", "also one", "s"),
        (3, "да нет", "two", "s"),
    ]
    profiles = fit_language_profiles(
        make_documents(spark, [*rows, (4, "xyz", None, "s")])
    )
    docs_df = make_documents(spark, enumerate(["AAA, ab!", "нет да", "xyz"]))
    predictions = {
        text: (language, score)
        for text, language, score in collect_predictions(docs_df, profiles)
    }
    assert predictions == {
        "AAA, ab!": ("also one", 1),
        "нет да": ("two", 1),
        "xyz": ("also one", 0),
    }
    assert filter_known_languages(docs_df, profiles, 0.3).count() == 2


def test_texts_without_letters_are_undetermined(odd):
    for text, language, score in collect_predictions(odd, fit_language_profiles(odd)):
        has_letter = any(character.isalpha() for character in text or "")
        assert (language, score > 0) == (("xx", True) if has_letter else ("und", False))


def test_empty_tables(odd, empty):
    empty_profiles = fit_language_profiles(empty)
    assert {row[1:] for row in collect_predictions(odd, empty_profiles)} == {("und", 0)}
    assert filter_known_languages(odd, empty_profiles, 0.3).count() == 13
    assert collect_predictions(empty, fit_language_profiles(odd)) == []
