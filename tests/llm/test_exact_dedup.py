import hashlib
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, length

from reelstitch.llm.exact_dedup import DigestIndex, find_exact_duplicates, sha256
from reelstitch.llm.perfect_hash import PerfectHash
from reelstitch.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, make_df


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for row in sorted(rows, key=lambda row: -len(row.text or "")):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append(row.doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 50_000])
def test_hash_is_perfect_minimal_and_compact(n_keys):
    keys = np.random.default_rng(0).integers(0, 2**64, (n_keys, 4), np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 128


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_COPIES_SQL)
        result_df = exact_copies(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("is_new", ["true", "false", "coalesce(doc_id % 2 = 0, false)"])
def test_edge_cases_match_brute_force_for_any_history_split(odd, in_order, is_new):
    result_df = find_exact_duplicates(odd.filter(is_new), odd.filter(f"not {is_new}"))
    assert_same_rows(result_df, reference_exact_dedup(in_order(odd)))


def test_resolves_hash_collisions_by_comparing_bytes(odd, in_order, wide_shuffles):
    def weak_digest(text):
        return sha256((length(text) % 2).cast("string"))

    result_df = find_exact_duplicates(odd, odd, digest=weak_digest).drop("digest")
    assert_same_rows(
        result_df, [row[:-1] for row in reference_exact_dedup(in_order(odd.union(odd)))]
    )


def test_saved_index_lookup_handles_present_and_missing_keys(spark, tmp_path):
    history_df = make_documents(
        spark, [(n, f"text{n % 50}" + " " * (n // 50)) for n in range(100)]
    )
    DigestIndex.build(history_df).save(f"{tmp_path}/index")
    probes_df = make_df(spark, "text string", [(f"text{n}",) for n in range(500)])
    probes_df = probes_df.withColumn("digest", sha256(col("text")))
    result_df = DigestIndex.load(spark, f"{tmp_path}/index").lookup(
        probes_df, n_probes=2_000_000
    )
    expected = [
        (f"text{n}", n + 50, 2) if n < 50 else (f"text{n}", None, None)
        for n in range(500)
    ]
    assert_same_rows(
        result_df.select("text", "slot.winner.doc_id", "slot.n_rows"), expected
    )


def test_empty_input_returns_no_rows(empty):
    assert find_exact_duplicates(empty, empty).collect() == []
