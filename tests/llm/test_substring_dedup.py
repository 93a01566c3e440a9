import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstitch.llm.deep_shallow import rank_suffixes
from reelstitch.llm.queries import repeated_substrings
from reelstitch.llm.substring_dedup import remove_repeated_bytes
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_same_rows


def reference_substring_dedup(rows, width):
    first_seen, results = {}, []
    for row in rows:
        data = (row.text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            location = row.doc_rank, row.doc_hash, start
            if first_seen.setdefault(data[start : start + width], location) != location:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((row.doc_id, len(data), spans, remaining))
    return results


def collect_results(df):
    return [
        (i, n, list(map(tuple, spans)), bytes(remaining))
        for i, n, spans, remaining in df.collect()
    ]


@settings(deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 30, b"abc" * 8]), max_size=40
    ),
    width=st.integers(8, 70),
    cut=st.floats(0, 1),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, width, cut):
    text = b"".join(parts) + b"z" * width
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    split_index = int(cut * len(windows))
    keys = [(start >= split_index, window) for start, window in enumerate(windows)]
    sizes = np.array([split_index, len(windows) - split_index])
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(keys)), sizes, width
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


def test_sample_matches_brute_force(spark, sample_dir, sample, in_order):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in reference_substring_dedup(
            in_order(sample), 100
        )
    ]
    assert_same_rows(repeated_substrings(spark, sample_dir), expected)


@pytest.mark.parametrize(("width", "lane_size"), [(100, 16), (11, 64)])
def test_finds_all_duplicates_in_hot_buckets(spark, in_order, width, lane_size):
    rng = random.Random(5)
    passages = [
        random_text(rng, 40).encode()[:n].decode(errors="ignore")
        for n in (60, 99, 100, 180)
    ]
    texts = [
        f"{random_text(rng, 9)}{rng.choice(passages)}{random_text(rng, 9)}"
        for _ in range(400)
    ]
    texts += [random_text(rng, 20)[:period] * 3 + "!" for period in range(30, 70)]
    texts += [
        (random_text(rng, 9)[:period] * 150)[: 100 + period] for period in range(1, 40)
    ]
    docs = make_documents(spark, enumerate(texts))
    result_df = remove_repeated_bytes(docs, width, lane_size)
    assert_same_rows(
        collect_results(result_df), reference_substring_dedup(in_order(docs), width)
    )


def test_edge_cases_match_brute_force(odd, in_order):
    assert_same_rows(
        collect_results(remove_repeated_bytes(odd)),
        reference_substring_dedup(in_order(odd), 100),
    )


def test_empty_input_returns_no_rows(empty):
    assert remove_repeated_bytes(empty).collect() == []
