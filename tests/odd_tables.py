"""Generate small versions of the standard tables, filled with edge-case rows.

All data here, including the deliberately corrupted text, is synthetic test data.
"""

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from reelstitch.film_rules import ALTERNATE_TITLE_KEYS, KEY_SYNONYMS
from reelstitch.sources.tables import METADATA_FIELDS, RATING_FIELDS, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MONEY_FRAGMENTS = (
    "$|$|$1|$12.5|$1,234|$ 2|,000|.500|7| |\xa0|\u2003|\n|\r| million| Billion|millon| milion|"
    "-|–|—|-a|[1]|[22] |US|£|(|."
).split("|")
DATE_FRAGMENTS = (
    "July |February\xa0|may |14, |30, |4, |1996|1997|1950|0000|0050|-07-14|/02/30|.13.20|\n| |"
    "TBA|🎬12🎬25|912919"
).split("|")
DURATION_FRAGMENTS = "1|42|102|0|٣| |\xa0|\n|h|hr|hours|hs|m|min|M|,|.|–".split("|")
TITLES = (
    "Dune|dune (film)|Dunes|Dun|June|D-U-N-E|Düne|A|B|AB|(x)|!!||東京|東京都|𐐨𐐩|𐐨|NA| padded |"
    'Say "When", Then|Two\nLines|back\\slash\\|The Long Walk Home 2|The Long Walk Home|'
    "The Long Talk Home"
).split("|")
PEOPLE = [f"Person {n}" for n in range(40)] + [
    " Person 1\xa0",
    "Éva",
    "éva",
    "𐐀",
    "ｚ",
    "",
    " ",
]
LANGUAGES = ["en", ["en"], ["en", "fr"], ["fr", "en"], '["en"]', [], 3, None]
NOTES = ["[1]", "(voice)", None, 7]
LIST_TEXTS = [
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'War'}, {'name': 'Drama'}]",
    "[{'name': ''}, {'name': \"Children's\"}]",
    "[{'name': 'War'}]",
    "{'name': 'A, \"B\"\\'}",
    "{'name': 'two\nlines '}",
    "[{'name': 'cut",
    "[]",
    None,
]
NUMBER_FIELDS = (
    "budget",
    "popularity",
    "revenue",
    "runtime",
    "vote_average",
    "vote_count",
)
EDGE_CASE_NUMBERS = [
    " 12 ",
    "+5",
    "-0",
    "1e3",
    ".5",
    "5.",
    "1e999",
    "NaN",
    "1d",
    "\t4",
    "7\n",
    "",
    "٣",
]
EDGE_CASE_DATES = [
    " 2001-05-01 ",
    "2001-02-30",
    "2001-5-1",
    "2001",
    "0000-01-01",
    "0900-03-01",
    "",
    None,
]
FILM_IDS = [*range(1, 110), 2**62, -(2**62), 0]
FIRST_DAY = date(2024, 1, 1)


def write_tables(data_dir, **tables):
    """Write all standard tables from lists of tuples or dictionaries; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        types = {
            column: ARROW_TYPES[dtype]
            for column, dtype in map(str.split, schema.split(", "))
        }
        input_rows = tables.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(types, row))
            for row in input_rows
        ]
        table = pa.Table.from_pylist(rows, pa.schema(types))
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def format_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _random_text_cell(rng, fragments):
    def make_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    strings = [make_text(), make_text(), make_text()]
    return rng.choice(
        [*strings, [make_text(), None, make_text()], [make_text(), 5], [], 95, None]
    )


def _random_page(rng, n_titles):
    title_id = rng.randrange(n_titles)
    edge_case_links = [f"tt{title_id:07}9", "TT1", ["tt0000001"], None]
    link = rng.choice([f"/tt{title_id:07}/"] * 20 + edge_case_links)
    page = {
        "url": rng.choice(
            [f"/page/{title_id}"] * 6 + [f"/page/{title_id + 1}", "", None]
        ),
        "title": rng.choice([*TITLES, None, ["In", "Parts"]]),
        "imdb_link": link,
        "Language": rng.choice(LANGUAGES),
        "Box office": _random_text_cell(rng, MONEY_FRAGMENTS),
        "Budget": _random_text_cell(rng, MONEY_FRAGMENTS),
        "Directed by": rng.choice([*PEOPLE, None]),
        "Starring": rng.choices(PEOPLE + NOTES, k=rng.choice([0, 1, 2, 3, 30])),
    }
    fragments = {"Release date": DATE_FRAGMENTS, "Running time": DURATION_FRAGMENTS}
    for canonical, synonyms in KEY_SYNONYMS.items():
        for key in rng.sample([canonical, *synonyms], rng.choice([0, 1, 1, 2])):
            page.setdefault(
                key,
                _random_text_cell(rng, fragments.get(canonical, ["Ann", " ", "Bo"])),
            )
    rare_keys = [
        *ALTERNATE_TITLE_KEYS[:4],
        "budget",
        "a.b",
        "`",
        "",
        "French ",
        "No. of episodes",
    ]
    for key in rare_keys:
        if rng.random() < 0.1:
            page[key] = rng.choice(["x", ["x", "y"], True, None])
    entries = [entry for entry in page.items() if rng.random() < 0.96]
    return dict(rng.sample(entries, len(entries)))


def _to_randomly_formatted_json(rng, value):
    return json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _random_metadata_row(rng):
    def sample_value(valid_values, edge_cases):
        return rng.choice(valid_values if rng.random() < 0.95 else edge_cases)

    edge_case_numbers = [*EDGE_CASE_NUMBERS, None, "9" * 19]
    row = {name: rng.choice([*TITLES, None]) for name in METADATA_FIELDS}
    for name in (
        "genres",
        "belongs_to_collection",
        "production_companies",
        "spoken_languages",
    ):
        row[name] = rng.choice(LIST_TEXTS)
    for name in NUMBER_FIELDS:
        row[name] = sample_value(
            ["0", "100", str(rng.randrange(5000))], edge_case_numbers
        )
    valid_dates = ["1950-06-01", "1965-01-01", "1996-07-14", "1997-01-01", "2016-02-29"]
    return row | {
        "adult": sample_value(
            ["False"] * 15 + ["True"], ["false", "False ", "torn prose", None]
        ),
        "id": sample_value(FILM_IDS, [None]),
        "imdb_id": sample_value(
            [f"tt{rng.randrange(30, 190):07}"], ["", "0", " tt0000040", None]
        ),
        "release_date": sample_value(valid_dates, EDGE_CASE_DATES),
        "video": sample_value(["False", "True"], ["", None]),
    }


def _split_row_at_line_break(row):
    """Return the truncated row and column-shifted row caused by a line break in the overview."""
    values = [row[name] for name in METADATA_FIELDS]
    split_index = METADATA_FIELDS.index("overview") + 1
    shifted_row = dict(
        zip(METADATA_FIELDS, ["rest of the overview", *values[split_index:]])
    )
    return dict(zip(METADATA_FIELDS, values[:split_index])), shifted_row | {"id": None}


def _random_metadata_lines(rng, snapshot):
    records = [
        ",".join(METADATA_FIELDS),
        "",
        "True,,x,,7",
        "False,,5,,8",
        "," * 21,
        "," * 20,
    ]
    for _ in range(160):
        row = rng.choice([_random_metadata_row(rng), rng.choice(snapshot)])
        if rng.random() < 0.35:
            row = snapshot[0] | {
                "id": 3,
                "budget": rng.choice("12"),
                "adult": row["adult"],
            }
        records.append(format_csv_record(row.get(name) for name in METADATA_FIELDS))
    rng.shuffle(records)
    timestamps = (
        datetime(2024, 1, 1) + timedelta(hours=25 * rng.randrange(90)) for _ in records
    )
    return [
        (3 * n, ts, record) for n, (ts, record) in enumerate(zip(timestamps, records))
    ]


def _random_rating(rng):
    event_date = FIRST_DAY + timedelta(days=rng.choice([0, 0, 1, 28, 29, 31, 69, 400]))
    epoch_seconds = (event_date - date(1970, 1, 1)).days * 86400 + rng.choice(
        [0, 1, 1800, 3600, 3601, 86399]
    )
    row = [
        rng.choice([1, rng.randrange(60), rng.randrange(60)]),
        rng.choice([3, rng.choice(FILM_IDS[:12]), rng.choice(FILM_IDS)]),
        rng.choice([0.5, 1.0, 2.5, 3.0, 4.0, 4.0, 4.5, 5.0]),
        epoch_seconds,
    ]
    edge_cases = [
        [None, 2**63 - 1],
        [None, 777],
        [None, 0.0, 4.25, 5.5, -1.0, math.nan, math.inf],
        [None, -1, -62135596800, -62135596801, 253402300799, 253402300800, 2**63 - 1],
    ]
    row = [
        rng.choice(options) if rng.random() < 0.04 else value
        for value, options in zip(row, edge_cases)
    ]
    return (*row, event_date + timedelta(days=rng.choice([0, 1, 1, 7, 8, 70])))


def write_edge_case_tables(data_dir, seed=0):
    """Write tables with nulls, duplicates, hot keys, extreme values and hard-to-parse text."""
    rng = Random(seed)
    pages = [
        _to_randomly_formatted_json(rng, _random_page(rng, 160)) for _ in range(330)
    ]
    pages += [
        "{}",
        "[]",
        "null",
        "",
        "7",
        pages[0][:-9],
        pages[1] + "}",
        pages[2] + "," + pages[3],
    ]
    pages += [
        f"[{pages[4]}]",
        "{'Director': 'x', 'imdb_link': 'y'}",
        f" {pages[5]}\n",
        pages[6],
    ]
    rng.shuffle(pages)

    def make_file_entries():
        films = [_random_page(rng, 220) for _ in range(rng.randrange(9))]
        return rng.sample([*films, {}, [], None, "timed out"], len(films) + 1)

    files = [_to_randomly_formatted_json(rng, make_file_entries()) for _ in range(24)]
    files += [
        files[0],
        files[1][:-4],
        files[2] + "]",
        "",
        "[]",
        '{"error": "try later"}',
    ]
    rng.shuffle(files)

    metadata = [_random_metadata_row(rng) for _ in range(260)]
    metadata[0] |= dict.fromkeys(NUMBER_FIELDS, "1")
    metadata += rng.sample(metadata, 15)
    metadata += [
        partial_row
        for row in metadata[:4]
        for partial_row in _split_row_at_line_break(row)
    ]

    ratings = [_random_rating(rng) for _ in range(2500)]
    lines = [format_csv_record(_random_rating(rng)[:4]) for _ in range(300)]
    lines += lines[:40] + [",".join(RATING_FIELDS), ""]
    lines += ['"1","3","4","5"', "1,3,4.0,5", " 1 ,+3,4e0,5"]
    lines += [
        "1,3",
        "1,3,4,5,",
        "1;3;4;5",
        "1,3,four,5",
        "1,3,NA,5",
        "1.0,3,4,5",
        ",,,",
    ]
    rng.shuffle(lines)

    tables = {
        "scraped_films": [(n * 2**33 - 7, text) for n, text in enumerate(pages)],
        "film_metadata": [{"line_no": 5 * n, **row} for n, row in enumerate(metadata)],
        "film_ratings": ratings + ratings[:200],
        "scrape_files": [
            (2 * n, FIRST_DAY + timedelta(3 * n), text) for n, text in enumerate(files)
        ],
        "metadata_lines": _random_metadata_lines(rng, metadata),
        "rating_lines": [
            (n, FIRST_DAY + timedelta(n // 30), text) for n, text in enumerate(lines)
        ],
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return write_tables(data_dir, **shuffled)
