"""Test CSV parsing from raw records and files. The truncated and malformed data is synthetic."""

import re
from collections import Counter
from random import Random

import pytest

from reelstitch.jobs import JOBS
from reelstitch.plans.catalog.audits import quarantine_report
from reelstitch.plans.ratings.cleaning import parse_rating_lines, scan_ratings_csv
from reelstitch.sources.quarantine import split_by_reason
from reelstitch.sources.store import Table, TableStore
from reelstitch.sources.tables import RATING_FIELDS
from tests.support import assert_same_rows, run_sql_definition, run_sql, make_df

TOO_MANY_FIELDS_REASON = "record has more fields than the header"


@pytest.fixture(scope="module")
def free_text():
    rng = Random(0)

    def random_text():
        return "".join(rng.choices("\"',\n\r\\ \t\0#aé🎬", k=rng.randint(1, 5)))

    return [(str(n), random_text(), random_text()) for n in range(3000)]


def test_ratings_scan_casts_types_and_quarantines_invalid_records(spark, tmp_path):
    valid = [
        "2,1,4.0,5",
        '"2","1","4","5"',
        " 2 ,+1,NA,5",
        "2,1,NaN,5",
        "2,1",
        "2,1,10.0,",
    ]
    invalid = {
        "2,1,four,5": "cannot convert rating",
        "2,1,Infinity,5": "cannot convert rating",
        "2;1;4;5": "cannot convert movieId",
        "2,1,4,5.5": "cannot convert timestamp",
        "2,1,4,5,6": TOO_MANY_FIELDS_REASON,
    }
    path = tmp_path / "ratings.csv"
    path.write_text(
        "\n".join(["movieId,userId,rating,timestamp", *valid, "", *invalid])
    )
    accepted, quarantined = split_by_reason(
        scan_ratings_csv(spark, str(path)), ["csv_text"]
    )

    assert_same_rows(
        accepted.select("user_id", "movie_id", "rating", "rated_epoch"),
        [(1, 2, 4.0, 5)] * 2
        + [(1, 2, None, 5)] * 2
        + [(1, 2, None, None), (1, 2, 10.0, None)],
    )
    assert_same_rows(quarantined, invalid.items())


def test_ratings_files_and_lines_are_parsed_identically(spark, tmp_path):
    header = ",".join(RATING_FIELDS)
    lines = [
        f"1,2,{rating},5"
        for rating in ("4.0d", "4f", "0x1p2", "\t4.0", "1e999", " 4 ", '"4')
    ]
    lines += ["٣,2,4,5", header, "", "#1,2", '"1","2"', "1,2,3,4,5", ",,,", "1,2,3,4"]
    (tmp_path / "ratings.csv").write_text("\n".join([header, *lines]), encoding="utf-8")
    from_file = split_by_reason(scan_ratings_csv(spark, str(tmp_path)), ["csv_text"])
    from_lines = parse_rating_lines(
        make_df(spark, "csv_text string", [(line,) for line in lines])
    )

    columns = list(RATING_FIELDS.values())
    assert_same_rows(
        from_file.accepted[columns], from_lines.accepted[columns].collect()
    )
    assert_same_rows(from_file.quarantined, from_lines.quarantined.collect())
    assert from_file.accepted.count() == 4


def test_mismatched_headers_raise_instead_of_misaligning_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.0,4\n")
    (tmp_path / "b.csv").write_text("movieId,userId,rating,timestamp\n2,1,3.0,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_ratings_csv(spark, str(tmp_path)).collect()


def test_quarantine_counts_reconcile_with_dropped_records(spark, odd_dir, tmp_path):
    report = quarantine_report(spark, odd_dir).collect()
    csv_errors = [row for row in report if row.source_name == "metadata_lines"]
    bad_casts = [row for row in csv_errors if row.reason != TOO_MANY_FIELDS_REASON]
    n_dropped = Counter(row.source_name for row in report if row not in bad_casts)
    assert all(
        '"adult":' in row.raw_text
        for row in report
        if row.source_name == "film_metadata"
    )
    inputs = {
        "rating_lines": (
            "ingest_ratings_csv",
            "csv_text <> '' AND csv_text NOT LIKE 'userId,%'",
        ),
        "metadata_lines": (
            "ingest_metadata_csv",
            "csv_text <> '' AND csv_text NOT LIKE 'adult,%'",
        ),
        "film_metadata": ("clean_metadata", "adult = 'False'"),
    }
    for source, (job, condition) in inputs.items():
        _, [(n_input_rows,)] = run_sql(
            odd_dir, f"SELECT count(*) FROM {source} WHERE {condition}"
        )
        assert (
            n_dropped[source]
            == n_input_rows - len(run_sql_definition(odd_dir, job))
            > 0
        )

    store = TableStore(spark, str(tmp_path))
    for source, (job, _) in (
        inputs | {"scrape_files": ("ingest_scrape_json", None)}
    ).items():
        JOBS[job](spark, odd_dir, store.root)
        assert (
            store.read(Table(f"{source}_quarantine")).count() == n_dropped[source] > 0
        )
    JOBS["metadata_upsert"](spark, odd_dir, store.root)
    assert (
        store.read(Table("metadata_quarantine")).count()
        == len(csv_errors)
        > len(bad_casts)
        > 0
    )
