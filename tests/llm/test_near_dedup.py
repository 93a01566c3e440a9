import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelstitch.llm.corpus import text_bytes
from reelstitch.llm.linking import Linker
from reelstitch.llm.near_dedup import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelstitch.llm.queries import near_duplicates
from tests.llm.corpora import (
    tokenize_on_ascii_whitespace,
    reference_components,
    make_documents,
    replace_random_words,
    random_text,
    words,
)
from tests.support import assert_same_rows, make_df


def reference_near_dedup(rows):
    token_lists = [tokenize_on_ascii_whitespace(row.text) for row in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in token_lists
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b), 1)
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    canonical_ids = [
        rows[root].doc_id for root in reference_components(len(rows), edges)
    ]
    return [
        (row.doc_id, len(shingles), canonical_id, row.doc_id == canonical_id)
        for row, shingles, canonical_id in zip(rows, shingle_sets, canonical_ids)
    ]


def test_sample_groups_match_brute_force(spark, sample_dir, sample, in_order):
    expected = reference_near_dedup(in_order(sample))
    assert sum(not is_canonical for *_, is_canonical in expected) > 80
    assert_same_rows(near_duplicates(spark, sample_dir), expected)


def test_hot_buckets_chains_and_threshold_pairs_match_brute_force(
    spark, in_order, wide_shuffles
):
    rng = random.Random(1)
    base = random_text(rng, 140)
    passage = random_text(rng, 100)
    chain_words = words(rng, 400)
    threshold_words = words(rng, 44)
    texts = [replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(250)] + [
        base
    ] * 100
    texts += [f"{passage} {random_text(rng, rng.randint(8, 60))}" for _ in range(200)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:34]),
        " ".join(threshold_words[11:]),
    ]
    rng.shuffle(texts)
    docs = make_documents(spark, enumerate(texts))
    assert_same_rows(
        find_near_duplicate_groups(docs), reference_near_dedup(in_order(docs))
    )


def test_edge_cases_match_brute_force(odd, in_order):
    assert_same_rows(
        find_near_duplicate_groups(odd), reference_near_dedup(in_order(odd))
    )


def test_empty_input_returns_no_rows(empty):
    assert drop_near_duplicates(empty).collect() == []


def test_half_key_collision_rate_matches_theory(spark):
    rng, lsh = random.Random(2), TensoredMinHash()
    texts = [
        " ".join(w[:n]) for w in (words(rng, 84) for _ in range(400)) for n in (84, 64)
    ]
    docs = make_documents(spark, enumerate(texts)).orderBy("doc_id")
    half_keys = [
        row[0] for row in docs.select(lsh.sketch(text_bytes())["halves"]).collect()
    ]
    collisions = [
        sum(a == b for a, b in zip(*pair))
        for pair in zip(half_keys[::2], half_keys[1::2])
    ]
    mean = sum(collisions) / len(collisions)
    variance = sum((n - mean) ** 2 for n in collisions) / len(collisions)
    assert mean == pytest.approx(32 * 0.75**2, rel=0.03)
    assert variance == pytest.approx(32 * 0.75**2 * (1 - 0.75**2), rel=0.25)
    assert lsh.miss_probability(0.75) < 4e-6


def test_finds_exact_components_in_sparsely_connected_group(spark):
    values = random.Random(3).sample(range(2000), 300)
    contents_df = make_df(spark, "node long, content long", enumerate(values))
    linker = Linker(contents_df, lambda left, right: F.abs(left - right) <= 2)
    members_df = contents_df.select(
        lit(0).alias("group"), "node", lit(0).alias("traits")
    )
    linker.settle(members_df, lambda left, right: left == right)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(values), 2)
        if abs(a - b) <= 2
    ]
    labels = linker.labelled(contents_df).select("node", "component").collect()
    assert reference_components(300, labels) == reference_components(300, edges)
