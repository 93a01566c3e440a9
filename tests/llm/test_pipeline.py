import random

import pytest

from corpus_pipeline import STAGES, run
from reelstitch.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents,
    replace_random_words,
    random_text,
)
from tests.support import make_df

BENCHMARK_ITEM = random_text(random.Random(12), 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = make_df(spark, "item_id long, text string", [(0, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def run_stages(spark, docs, data_dir):
    columns = docs.columns
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns + ["copy_no"] * (name == "source_mixing")
        yield name, docs.collect()


def test_each_stage_removes_expected_documents(spark, data_dir):
    rng = random.Random(13)
    clean_texts = {
        n: f"{random_text(rng, 200)}\nAll rights reserved." for n in range(40)
    }
    bad_texts = {
        100: "12345 !!!",
        101: "совсем другой язык " * 5,
        102: clean_texts[0].upper(),
        103: replace_random_words(rng, clean_texts[1], 1).replace("a ", "a\n"),
        104: f"{random_text(rng, 100)} {replace_random_words(rng, BENCHMARK_ITEM, 2)} {random_text(rng, 100)}",
    }
    docs = make_documents(spark, (clean_texts | bad_texts).items())
    results = dict(run_stages(spark, docs, data_dir))
    id_diffs = {
        name: {row.doc_id for row in rows} ^ set(clean_texts)
        for name, rows in results.items()
    }
    assert list(id_diffs.values()) == [{102, 103, 104}, {103, 104}, {104}, set(), set()]
    assert [row.doc_id for row in results["line_dedup"] if "reserved" in row.text] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in results["source_mixing"])
    assert len(results["source_mixing"]) == 60

    docs.write.parquet(f"{data_dir}/documents.parquet")
    assert sorted(run(spark, data_dir).collect()) == sorted(results["source_mixing"])


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("language_id", 13),
        ("line_dedup", 14),
        ("near_dedup", 13),
        ("decontamination", 18),
    ],
)
def test_each_stage_handles_edge_cases(spark, data_dir, odd, name, n_rows):
    result_df = dict(STAGES)[name](spark, odd, data_dir)
    rows = result_df.collect()
    assert result_df.dtypes == odd.dtypes
    assert len(rows) == n_rows
    assert all(
        row[column] == f"own {column}" for row in rows for column in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_no_rows(spark, data_dir, empty):
    assert not any(rows for _, rows in run_stages(spark, empty, data_dir))
