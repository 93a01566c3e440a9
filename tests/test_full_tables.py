"""Test persisted tables with data-dependent schemas. All film data is synthetic."""

import json
from datetime import date

import pytest

from reelstitch.jobs import JOBS
from reelstitch.plans.scrape.cleaning import CLEAN_FILMS
from reelstitch.plans.scrape.deliveries import QUARANTINE
from reelstitch.sources.store import TableStore
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

FILM = {"Director": "A", "imdb_link": "tt0000001", "French": "F", "Prod. code": "7"}
RATINGS = [(1, 1, 10.0), (1, 1, 10.0), (None, 1, 4.25), (1, 2, 0.5), (1, None, 3.0)]


@pytest.fixture
def data_dir(tmp_path):
    metadata = {
        "line_no": 0,
        "adult": "False",
        "id": 1,
        "imdb_id": "tt0000001",
        "budget": "1",
    }
    pages = [(0, json.dumps(FILM))]
    return write_tables(
        tmp_path, scraped_films=pages, film_metadata=[metadata], film_ratings=RATINGS
    )


def test_cleaning_stores_alternate_titles_and_dense_keys(spark, data_dir):
    store = TableStore(spark)
    JOBS["clean_scraped_records"](spark, data_dir, store.root)
    film = store.read(CLEAN_FILMS).first()
    assert (film["alt_titles"], film["Prod. code"]) == ([("French", "F")], ["7"])


def test_loads_scrape_files_into_wide_table(spark, tmp_path):
    other_films = [
        {"Directed by": ["B", "C"], "imdb_link": f"tt000000{n}"} for n in range(2, 5)
    ]
    first_film = FILM | {"Budget": "$2 million", "Length": "9 m", "Released": "1999"}
    first_film["Running Time"] = "x"
    payloads = [json.dumps([None, first_film, *other_films]), "[{", json.dumps([FILM])]
    files = [
        (file_no, date(2024, 1, 1), payload) for file_no, payload in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, scrape_files=files)
    store = TableStore(spark)

    columns = ["Director", "Prod. code", "Release date", "Running Time", "imdb_link"]
    parsed = "tt0000001", None, 2e6, date(1999, 1, 1), 9.0
    expected = [
        (
            0,
            2,
            *parsed,
            ["French"],
            ["F"],
            columns,
            ["A", "7", "1999", "x", "tt0000001"],
        )
    ]
    for index, film in enumerate(other_films, 3):
        link = film["imdb_link"]
        expected.append(
            (0, index, link, *[None] * 6, columns, ["B C", None, None, None, link])
        )
    assert_same_rows(JOBS["load_scrape_files"](spark, data_dir, store.root), expected)
    assert store.read(QUARANTINE).count() == 2

    pruned = JOBS["load_scrape_files"](spark, data_dir, store.root, null_ratio=0.75)
    dense_fields = ["Director", "imdb_link"], ["A", "tt0000001"]
    assert_same_rows(
        pruned.filter("element_no = 2"), [(0, 2, *parsed, None, None, *dense_fields)]
    )
