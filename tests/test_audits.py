"""Test the audit jobs against hand-computed results. All film data is synthetic."""

import json

import pytest

from reelstitch.jobs import JOBS
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

PAGES = [
    {"Box office": ["$1", "$2"], "Language": "en", "Released": "January 10, 1996"},
    {"Box office": "$10-12 million", "Budget": "$10-12 million", "Released": "1996"},
    {"Box office": 5, "Language": ["en"], "Released": "January 10, 1996"},
    {"Budget": "£3 million", "Language": None},
]

# (adult, video, release_date) for each page's metadata row, plus three rows with no matching page.
METADATA = [
    ("False", "True", "1964-12-31"),
    ("False", "False", "1964-12-31"),
    ("False", "False", "1965-01-01"),
    ("False", None, "1950-01-01"),
    ("True", "False", None),
    ("false", "False", None),
    (None, "False", None),
]

EXPECTED = {
    "discover_keys": [
        ("Director", 1, 0, 4, 4, 0, 0, 0),
        ("imdb_link", 2, 0, 4, 4, 0, 0, 0),
        ("Box office", 3, 0, 3, 1, 1, 0, 1),
        ("Language", 4, 0, 3, 1, 1, 1, 0),
        ("Released", 5, 0, 3, 3, 0, 0, 0),
        ("Budget", 6, 1, 2, 2, 0, 0, 0),
    ],
    "audit_non_string_cells": [
        (0, "tt0000000", "list", 2, "$1 $2"),
        (2, "tt0000002", "other", 1, "5"),
    ],
    "audit_unmatched_money": [
        (0, "Box office", "tt0000000", "$1 $2"),
        (1, "Box office", "tt0000001", "$10-12 million"),
        (2, "Box office", "tt0000002", "5"),
        (3, "Budget", "tt0000003", "£3 million"),
    ],
    "audit_adult_flag": [
        (5, "false", 5, "tt0000005", "1", None, None),
        (6, None, 6, "tt0000006", "1", None, None),
    ],
    "video_value_counts": [("False", 2, 1), (None, 1, 2)],
    "language_value_counts": [("missing", [], 2, 1), ("list", ["en"], 1, 2)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pages = [
        (n, json.dumps({"Director": "A", "imdb_link": f"tt{n:07}", **page}))
        for n, page in enumerate(PAGES)
    ]
    metadata = [
        {"line_no": n, "id": n, "imdb_id": f"tt{n:07}", "budget": "1"}
        | dict(zip(["adult", "video", "release_date"], row))
        for n, row in enumerate(METADATA)
    ]
    base_dir = tmp_path_factory.mktemp("audits")
    return write_tables(base_dir, scraped_films=pages, film_metadata=metadata)


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_returns_expected_rows(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), EXPECTED[name])


def test_match_is_rejected_only_when_both_date_thresholds_are_crossed(spark, data_dir):
    pairs = JOBS["match_sources"](spark, data_dir).select("record_pos", "rejected")
    assert_same_rows(pairs, [(0, True), (1, False), (2, False), (3, False)])
