import math
import random
import zlib
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest

from reelstitch.llm import language_model, maxent
from reelstitch.llm.language_model import LanguageModel
from reelstitch.llm.maxent import TokenTree
from reelstitch.llm.queries import language_model_scores
from tests.llm.corpora import (
    tokenize_on_ascii_whitespace,
    make_documents,
    make_edge_case_rows,
    words,
)
from tests.support import assert_same_rows

BASE_COLUMNS = "doc_id", "n_tokens", "n_known", "base_score"


def reference_unigram_scores(train_rows, rows):
    counts = Counter(
        token
        for row in train_rows
        for token in [*tokenize_on_ascii_whitespace(row[1]), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in [*tokenize_on_ascii_whitespace(text), None]]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 0.5) / total) for c in freqs
        )


def test_sample_has_exact_unigram_scores_and_model_beats_them_on_held_out_texts(
    spark, sample_dir, sample
):
    rows = sample.collect()
    held_out_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 1
    }
    train_rows = [row for row in rows if row.doc_id not in held_out_ids]
    result_df = language_model_scores(spark, sample_dir)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS), reference_unigram_scores(train_rows, rows)
    )

    held_out_rows = result_df.filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert held_out_rows[0].train_tokens == sum(
        len(tokenize_on_ascii_whitespace(row.text)) + 1 for row in train_rows
    )
    assert sum(row.score > row.base_score for row in held_out_rows) > 0.95 * len(
        held_out_rows
    )


def test_gradient_updates_learn_word_order_and_skip_grams(spark):
    rng = random.Random(9)
    openers = words(rng, 10)
    fillers = [f"{word}{n}" for n, word in enumerate(words(rng, 3000))]

    def make_text(get_closing_word):
        sampled_openers = rng.choices(openers, k=30)
        return " ".join(
            f"{word} {rng.choice(fillers)} {get_closing_word(word)}!"
            for word in sampled_openers
        )

    train_df = make_documents(spark, [(n, make_text(str)) for n in range(1500)])
    held_out_df = make_documents(
        spark, enumerate([make_text(str), make_text(lambda _: rng.choice(openers))])
    )
    matching, randomized = (
        LanguageModel.train(train_df).score(held_out_df).orderBy("doc_id").collect()
    )
    untrained = (
        LanguageModel.train(train_df, updates=0)
        .score(held_out_df)
        .orderBy("doc_id")
        .first()
    )
    assert matching.score > untrained.score + 40
    assert matching.score > randomized.score + 20


@pytest.mark.parametrize("common_tokens", [3, 100_000])
def test_context_distinguishes_rare_words_with_same_suffix(spark, common_tokens):
    rare_words = [f"w{n:02}ing" for n in range(40)]
    frequent_words = [f"filler{n}" for n in range(150)]
    texts = [" ".join(frequent_words)] * 400 + [
        f"cue{n} {word}" for n, word in enumerate(rare_words)
    ] * 300
    train_df = make_documents(spark, enumerate(texts))
    model = LanguageModel.train(train_df, common_tokens=common_tokens)
    pairs_df = make_documents(
        spark, enumerate(f"cue{n} {word}" for n in range(40) for word in rare_words)
    )
    probs = [10**row.score for row in model.score(pairs_df).orderBy("doc_id").collect()]
    assert sum(probs) <= 1
    for n in range(40):
        candidate_probs = probs[40 * n : 40 * (n + 1)]
        assert candidate_probs.pop(n) > 2 * max(candidate_probs)


def test_probabilities_of_all_short_texts_sum_to_nearly_one(spark):
    rng = random.Random(10)
    texts = [""] + [f"{a} {b}" for a in "abc" for b in ["", *"xyz"]]
    model = LanguageModel.train(
        make_documents(spark, enumerate(rng.choices(texts, k=200_000)))
    )
    all_texts = [
        " ".join(tokens)
        for length in range(5)
        for tokens in product("abcxyz", repeat=length)
    ]
    scores = model.score(make_documents(spark, enumerate(all_texts))).collect()
    assert 0.97 < sum(10**row.score for row in scores) <= 1 + 1e-6


@pytest.mark.parametrize("common_tokens", [3, 100_000])
def test_edge_cases_have_exact_unigram_scores_for_any_broadcast_vocabulary_size(
    odd, common_tokens
):
    scores_df = LanguageModel.train(odd, common_tokens=common_tokens).score(odd)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS),
        reference_unigram_scores(make_edge_case_rows(), make_edge_case_rows()),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_empty_tables(odd, empty):
    model = LanguageModel.train(empty)
    assert model.score(empty).collect() == []
    assert_same_rows(
        model.score(odd).select(*BASE_COLUMNS),
        reference_unigram_scores([], make_edge_case_rows()),
    )


def test_texts_are_checkpointed_once_for_training_and_once_for_scoring(
    spark, monkeypatch
):
    checkpoint_counts = Counter()
    original_checkpoint = language_model.checkpoint

    def checkpoint_spy(table, *inputs):
        checkpoint_counts.update(table.columns)
        return original_checkpoint(table, *inputs)

    monkeypatch.setattr(language_model, "checkpoint", checkpoint_spy)
    rows = [(1, "a b c a"), (2, "c d")]
    docs_df = make_documents(spark, rows)
    scores_df = LanguageModel.train(docs_df, updates=1, common_tokens=1).score(docs_df)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS), reference_unigram_scores(rows, rows)
    )
    assert checkpoint_counts["text"] == 2


def test_product_of_path_priors_equals_leaf_probability():
    histogram = [(200, 1, 700), (200, 2, 67), (200, 9, 1), (201, 3, 5)]
    counts = np.array([0] + [1] * 700 + [2] * 67 + [9]) + 0.5
    leaves = np.full(len(counts), 200), np.arange(len(counts))
    tokens, _, priors, outcomes = TokenTree.of(histogram, 0.5).choices(*leaves)
    leaf_probs = np.exp(
        np.bincount(tokens, np.log(priors[np.arange(len(tokens)), outcomes]))
    )
    assert leaf_probs == pytest.approx(counts / counts.sum(), rel=1e-5)


def test_small_corpus_caps_training_partitions_at_default_parallelism(
    spark, configure, wide_shuffles, monkeypatch
):
    partition_counts = []
    original_improved = language_model._improved

    def improved_spy(predictor, texts):
        partition_counts.append(texts.rdd.getNumPartitions())
        return original_improved(predictor, texts)

    monkeypatch.setattr(language_model, "_improved", improved_spy)
    n_cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(3 * n_cores)})
    rows = [(n, f"a b{n % 7} c{n}") for n in range(200)]
    docs_df = make_documents(spark, rows)
    scores_df = LanguageModel.train(docs_df, common_tokens=3).score(docs_df)
    assert_same_rows(
        scores_df.select(*BASE_COLUMNS), reference_unigram_scores(rows, rows)
    )
    assert partition_counts == [n_cores, n_cores]


def test_gradient_steps_match_reference_scatter_add():
    rng = np.random.default_rng(0)
    tree = TokenTree.of([(3, 50, 1), (200, 1, 700)], 0.5)
    slots = rng.choice([3, 200], 5000)
    positions = np.where(slots == 3, 1, rng.integers(0, 701, len(slots)))
    inputs = rng.integers(0, 2**32, (5, len(slots))), slots, positions
    model, reference_model = (
        maxent.MaxEnt(np.zeros((4096, 16), np.float32), tree) for _ in range(2)
    )
    update_counts, expected_counts = np.zeros((2, 4096), np.int64)
    model.descend(*inputs, update_counts)
    for _, rows, _, odds, targets in reference_model._steps(*inputs):
        errors = odds / np.einsum("tk->t", odds)[:, None]
        errors.ravel()[targets] -= 1
        step_counts = np.bincount(rows.ravel(), minlength=len(update_counts))
        rates = (
            -1 / (maxent.DAMPING + expected_counts / maxent.DECAY + step_counts)
        ).astype(np.float32)
        np.add.at(reference_model.weights, rows, rates[rows, None] * errors)
        expected_counts += step_counts
    assert np.array_equal(update_counts, expected_counts)
    assert np.array_equal(model.weights, reference_model.weights)


def test_scatter_add_is_used_only_for_repeated_rows(monkeypatch):
    scatter_sizes = []

    def add_at_spy(values, indices, deltas):
        scatter_sizes.append(len(indices))
        np.add.at(values, indices, deltas)

    numpy_spy = SimpleNamespace(**vars(np) | {"add": SimpleNamespace(at=add_at_spy)})
    monkeypatch.setattr(maxent, "np", numpy_spy)
    features = 2 * np.arange(500).reshape(5, 100)
    features[0, 1] = features[0, 0]
    model = maxent.MaxEnt(
        np.zeros((4096, 16), np.float32), TokenTree.of([(3, 50, 1)], 0.5)
    )
    model.descend(features, np.full(100, 3), np.full(100, 1), np.zeros(4096, np.int64))
    assert model.weights.any(axis=1).sum() == 998
    assert sum(scatter_sizes) == 2 * 8


def test_token_is_scored_once_per_context(monkeypatch):
    rng = np.random.default_rng(1)
    tree = TokenTree.of([(3, 50, 1), (200, 1, 700)], 0.5)
    model = maxent.MaxEnt(rng.standard_normal((4096, 16), np.float32), tree)
    contexts = rng.integers(0, 2**32, (5, 10)).repeat(3, axis=1)
    inputs = contexts, np.tile([3, 200, 200], 10), np.tile([1, 1, 2], 10)
    unbatched_lifts = [
        model.log_lifts(*(values[..., [n]] for values in inputs))[0] for n in range(30)
    ]
    batch_sizes = []
    original_choices = TokenTree.choices

    def choices_spy(tree, slots, positions):
        batch_sizes.append(len(slots))
        return original_choices(tree, slots, positions)

    monkeypatch.setattr(TokenTree, "choices", choices_spy)
    assert (
        model.log_lifts(*(np.tile(values, 100) for values in inputs)).tolist()
        == unbatched_lifts * 100
    )
    assert sum(batch_sizes) == 30
