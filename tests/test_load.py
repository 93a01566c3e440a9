"""Test the end-to-end load from source files to an embedded database.

All film data, including the truncated metadata record, is synthetic.
"""

import json
from datetime import date

import pytest

from reelstitch.cli import main
from reelstitch.film_rules import CATALOG_COLUMNS
from reelstitch.sources.tables import METADATA_FIELDS
from tests.odd_tables import format_csv_record
from tests.support import make_df

OVERVIEW = ' A "quoted" word,\na new line and 東京 ' * 2000


def make_page(film_id, budget, box_office, release_date, length):
    return {
        "imdb_link": f"/title/tt000000{film_id}/",
        "Directed by": ["Ann, Jr.", 'Bo "B"'],
        "Budget": budget,
        "Box office": box_office,
        "Release date": release_date,
        "Running time": length,
    }


def make_export_record(adult, film_id, budget, revenue, runtime, release_date):
    fields = {
        "adult": adult,
        "id": film_id,
        "imdb_id": f"tt000000{film_id}",
        "budget": budget,
        "revenue": revenue,
        "runtime": runtime,
        "release_date": release_date,
        "overview": OVERVIEW,
        "tagline": "N/A",
    }
    return format_csv_record(fields.get(name) for name in METADATA_FIELDS)


@pytest.fixture
def sources(tmp_path):
    scrape_dir = tmp_path / "scrape"
    scrape_dir.mkdir()
    batch_1 = [
        make_page(
            1, "$10–12 million", "$1,234,567", "July 14, 1996", "1 hour 42 minutes"
        )
    ]
    batch_2 = [
        make_page(1, "$99 million", "$99 million", "1999", "99 min"),
        make_page(2, "$3 million", "unknown", "2001", "90 min"),
        make_page(3, "$1 million", "$1 million", "December 2006", "80 min"),
        make_page(4, "$1 million", "$1 million", "2001", "30 min")
        | {"No. of episodes": "8"},
        make_page(5, "$1 million", "$1 million", "2001", "80 min"),
        make_page(6, "$1 million", "$1 million", "2001", "80 min"),
    ]
    (scrape_dir / "1.json").write_text(json.dumps(["timed out", *batch_1]))
    (scrape_dir / "2.json").write_text(json.dumps(batch_2, indent=2))

    records = [
        ",".join(METADATA_FIELDS),
        make_export_record("False", 1, 0, 0, 0, "1996-07-14"),
        make_export_record("False", 2, 500, 0, None, "2001-05-01"),
        make_export_record("False", 3, 1, 1, 1, "1953-08-05"),
        make_export_record("False", 4, 1, 1, 1, "2001-01-01"),
        make_export_record("True", 5, "never read", 1, 1, "2001-01-01"),
        make_export_record("False", 6, "1,000", 1, 1, "2001-01-01"),
        "rest of a torn overview,0.5,/a.jpg",
    ]
    metadata_path = tmp_path / "metadata.csv"
    ratings_path = tmp_path / "ratings.csv"
    metadata_path.write_text("\n".join(records), encoding="utf-8")
    lines = ["1,1,4.0,9", "2,1,4,9", "3,1,0.5,9", "1,99,5.0,9", "garbled"]
    ratings_path.write_text("\n".join(["userId,movieId,rating,timestamp", *lines]))
    return str(scrape_dir), str(metadata_path), str(ratings_path)


def test_cli_reports_jdbc_connection_failure(spark, sources, tmp_path, capsys):
    options = dict(zip(["--scrape", "--metadata", "--ratings"], sources))
    options |= {
        "--output-dir": str(tmp_path / "out"),
        "--jdbc-url": "jdbc:derby:memory:absent",
    }
    assert main(["load", *(arg for option in options.items() for arg in option)]) == 1
    assert "cannot load movies" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "preview_first_records" in capsys.readouterr().out
    output_path = str(tmp_path / "preview")
    assert main(["run", "preview_first_records", odd_dir, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 5
