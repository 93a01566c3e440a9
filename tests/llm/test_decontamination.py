import random
import re
from itertools import combinations

import numpy as np
import pytest

from reelstitch.llm.corpus import read_benchmark
from reelstitch.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from reelstitch.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    tokenize_alphanumeric,
    random_text,
    words,
)
from tests.support import assert_same_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def find_matched_positions(doc_tokens, item_tokens):
    """Return matched token positions by comparing all document and benchmark item windows."""
    window_size = min(13, len(item_tokens))
    if window_size < 8 or len(doc_tokens) < window_size:
        return set()
    is_equal = doc_tokens[:, None] == item_tokens
    n = len(doc_tokens) - window_size + 1
    m = len(item_tokens) - window_size + 1
    match_counts = sum(
        is_equal[k : k + n, k : k + m].astype(np.int8) for k in range(window_size)
    )
    windows = np.argwhere(match_counts >= (11 if window_size == 13 else window_size))
    return {i + k for i, _ in windows for k in range(window_size)}


def reference_decontamination(rows, items):
    def hash_tokens(text):
        return np.array([hash(word) for word in tokenize_alphanumeric(text)])

    items, results = [(item_id, hash_tokens(text)) for item_id, text in items], []
    for row in rows:
        doc_tokens = hash_tokens(row[1])
        matches = [
            (item_id, find_matched_positions(doc_tokens, item))
            for item_id, item in items
        ]
        covered = set().union(*(positions for _, positions in matches))
        mask = "".join("#" if i in covered else " " for i in range(len(doc_tokens)))
        item_ids = sorted(
            {item_id for item_id, positions in matches if positions} - {None}
        )
        results.append(
            (
                row[0],
                bool(covered),
                item_ids,
                [m.span() for m in re.finditer("#+", mask)],
            )
        )
    return results


def collect_results(result_df):
    return [(*row[:3], list(map(tuple, row.spans))) for row in result_df.collect()]


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = reference_decontamination(
        sample.collect(), read_benchmark(spark, sample_dir).collect()
    )
    assert 10 < sum(row[1] for row in expected) < 100
    assert_same_rows(
        collect_results(benchmark_contamination(spark, sample_dir)), expected
    )


def test_tolerates_two_substitutions_but_not_three(spark, wide_shuffles):
    rng = random.Random(6)
    item = words(rng, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    variants = (
        " ".join("x" if i in positions else w for i, w in enumerate(item))
        for positions in substitutions
    )
    rows = [
        (n, f"{random_text(rng, n % 7)} {variant.upper()}!")
        for n, variant in enumerate(variants)
    ]
    items = [(1, ", ".join(item))]
    expected = reference_decontamination(rows, items)
    assert [row[1] for row in expected] == [
        len(positions) == 2 for positions in substitutions
    ]
    result_df = find_contamination(
        make_documents(spark, rows), make_df(spark, ITEM_SCHEMA, items)
    )
    assert_same_rows(collect_results(result_df), expected)


def test_edge_case_documents_and_items_match_brute_force(spark, odd):
    shared_words = make_edge_case_rows()[3][1].split()
    long_doc_words = make_edge_case_rows()[10][1].split()
    items = [
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "la " * 15),
        (None, " ".join(long_doc_words[-20:])),
    ]
    items += [(5, " ".join(shared_words[:8])), (6, " ".join(shared_words[40:52]))] * 2
    benchmark_df = make_df(spark, ITEM_SCHEMA, items)
    expected = reference_decontamination(make_edge_case_rows(), items)
    assert_same_rows(collect_results(find_contamination(odd, benchmark_df)), expected)
    clean_df = drop_contaminated(odd, benchmark_df)
    assert clean_df.columns == odd.columns
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[1]]
    )


def test_empty_tables(spark, odd, empty):
    assert drop_contaminated(odd, make_df(spark, ITEM_SCHEMA, [])).count() == len(
        make_edge_case_rows()
    )
    assert (
        find_contamination(
            empty, make_df(spark, ITEM_SCHEMA, [(1, "la " * 15)])
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=["########"])
