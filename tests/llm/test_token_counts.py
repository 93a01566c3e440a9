import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from reelstitch.llm.queries import TOKENIZER_FILE, token_counts
from reelstitch.llm.token_counts import (
    UnigramCounter,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_same_rows


def build_reference_model(scores, byte_fallback):
    """Build a reference unigram model from vocabulary scores with the `tokenizers` library."""
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    vocabulary = [(piece, max(scores.values())) for piece in special_tokens] + list(
        scores.items()
    )
    return Unigram(vocabulary, 0, byte_fallback)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count(model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    normal_piece_ids = range(3 + 256, processor.get_piece_size())
    model = build_reference_model(
        {processor.id_to_piece(i): processor.get_score(i) for i in normal_piece_ids},
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(deadline=None, database=None, max_examples=500)
@given(
    scores=st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    text=st.text("▁abé\U0001f600", max_size=30),
    byte_fallback=st.booleans(),
)
def test_ties_and_unknown_tokens_match_reference_tokenizer(scores, text, byte_fallback):
    expected = len(build_reference_model(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected


def test_sample_matches_reference_tokenizer(spark, sample_dir, sample, library_count):
    expected = [(row.doc_id, library_count(row.text)) for row in sample.collect()]
    assert_same_rows(token_counts(spark, sample_dir), expected)


def test_edge_cases_match_reference_tokenizer(odd, model_path, library_count):
    counts_df = count_tokens(odd, model_path)
    assert counts_df.columns == [*odd.columns, "n_tokens"]
    expected = [(row[0], library_count(row[1])) for row in make_edge_case_rows()]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert aggregate_token_counts(counts_df).first()[:2] == (
        len(expected),
        sum(n for _, n in expected),
    )


def test_empty_input_returns_no_rows(empty, model_path):
    assert count_tokens(empty, model_path).collect() == []
