"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pytest

from reelstitch.llm.queries import secret_findings
from reelstitch.llm.secret_scan import (
    MODEL_KIND,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, make_df

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_rules(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if m[2][7:]
    ]
    spans += [
        ("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m[0][15:]
    ]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m[0][31:]]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(sample):
    return RandomnessModel.train(generate_labelled_samples(sample))


def test_sample_matches_reference_regexes(spark, sample_dir, sample):
    def build_expected_row(row):
        spans = by_rules(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = secret_findings(spark, sample_dir)
    rows = result_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], map(build_expected_row, sample.collect())
    )
    assert all(row.n_markov == row.n_assign for row in rows)
    assert not re.search("Python|Exchange", get_physical_plan(result_df))


def test_rules_handle_edge_case_texts(spark, model):
    texts = [
        "\U0001f600é PassWord' :  'abcdefgh' token=short secret=token=12345678",
        "token=passwd: abcdefghij APIKEY=" + "0a" * 16 + " ſecret=abcdefgh",
        f"AKIA{'A' * 11} AKIA{'7' * 12}\n{'f' * 31} {'f' * 32}",
        "token=abcdefgh " * 5000 + "0" * 500_000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    for row in find_secrets(make_documents(spark, rows), model).collect():
        assert [tuple(s) for s in row.secrets if s.kind != MODEL_KIND] == by_rules(
            row.text
        )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(8)
    base32 = string.ascii_lowercase + "234567"
    alphabets = string.ascii_letters + string.digits, "0123456789ABCDEF", base32
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 200
    ]
    identifiers = """getElementsByTagName XMLHttpRequestUpload internationalization MAXIMUM_RETRY_ATTEMPTS
        convert_celsius_to_fahrenheit usr/local/share/applications shopping-cart-checkout-button
        ConcurrentModificationException quarterly_report_2019_final onPaymentReceived2""".split()
    docs = make_documents(
        spark, enumerate(f"é, {token}." for token in keys + identifiers)
    )
    rows = find_secrets(docs, model).collect()
    flagged = {
        r.text[s.start : s.end] for r in rows for s in r.secrets if s.kind == MODEL_KIND
    }
    assert flagged <= set(keys)
    assert len(flagged) >= 0.98 * len(keys)


def test_handles_edge_cases_and_empty_input(spark, odd, empty):
    scanned_df = find_secrets(
        odd, RandomnessModel.train(generate_labelled_samples(odd))
    )
    assert scanned_df.columns == [*odd.columns, "secrets"]
    assert len(scanned_df.collect()) == len(make_edge_case_rows())
    assert (
        find_secrets(
            empty, RandomnessModel.train(generate_labelled_samples(empty))
        ).collect()
        == []
    )
    nulls_df = make_df(
        spark, "token string, is_random boolean", [(None, True), ("abc", None)]
    )
    assert not any(RandomnessModel.train(nulls_df).log_ratios)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    fragments = [
        "token",
        "API_key",
        "pAsswd",
        "ſecret",
        "AKIA",
        "0a1b2c3d" * 2,
        "ABCD1234",
        "xyz",
    ]
    fragments += [*"==::  '\"\n\0é\U0001f600"]
    rng = random.Random(12)
    texts = ["é token = 'abcdefgh' password=abcdefg"]
    texts += ["".join(rng.choices(fragments, k=120)) for _ in range(500)]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert rows[0][1:5] == (1, 0, 0, hashlib.sha256(b"assign:2:19").hexdigest())
    for row, spans in zip(rows, map(by_rules, texts), strict=True):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[1:5] == (*counts, hashlib.sha256(serialized.encode()).hexdigest())
