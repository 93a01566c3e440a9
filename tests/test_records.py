"""Tests for reading and filtering semi-structured records and normalizing their keys."""

import json

from pyspark.sql.functions import substring_index, to_json

from reelstitch.film_rules import KEY_SYNONYMS
from reelstitch.operators import records
from reelstitch.plans.scrape.cleaning import (
    PRUNED_FILMS,
    clean_films,
    clean_films_with_extra_columns,
    film_pages,
    prune_sparse_columns,
    pruned_film_records,
    read_pages,
    read_raw_pages,
)
from reelstitch.sources.json_records import (
    parse_records,
    scan_json_lines,
    scan_json_records,
)
from reelstitch.sources.store import TableStore
from tests.support import assert_same_rows, run_sql_definition, make_df


def make_pages(spark, *objects):
    rows = [(position, json.dumps(value)) for position, value in enumerate(objects)]
    return parse_records(
        make_df(spark, "record_pos bigint, record_json string", rows), "record_json"
    )


def collect_json_objects(df, column="record"):
    json_rows = df.orderBy("record_pos").select(to_json(column)).collect()
    return [text and json.loads(text) for (text,) in json_rows]


def test_parse_records_accepts_only_a_single_valid_json_object(spark):
    # The malformed JSON is synthetic test data.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}]',
        '{"a": tru, "b": 2}',
        '{"a": [1',
    ]
    malformed.append('{"a": 1},null]} x')
    texts = [
        '\n{"a": null} ',
        "{}",
        *malformed,
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        '""',
        "null",
        "",
    ]
    parsed_df = parse_records(
        make_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    assert_same_rows(
        parsed_df.filter("record IS NOT NULL").select("text"), [(texts[0],), ("{}",)]
    )


def test_film_filter_checks_key_presence_not_value(spark):
    film = {"Director": None, "imdb_link": None}
    pages_df = make_pages(
        spark,
        film,
        film | {"No. of episodes": None},
        {"director": "A", "imdb_link": "x"},
    )
    assert collect_json_objects(film_pages(pages_df)) == [film]


def test_keys_moved_to_map_are_removed_from_record(spark):
    pages_df = make_pages(
        spark, {"French": "Le Film", "Hangul": None, "title": "A"}, {"title": "B"}
    )
    result_df = records.move_keys_to_map(pages_df, ["French", "Hangul"], "titles")
    assert collect_json_objects(result_df) == [{"title": "A"}, {"title": "B"}]
    assert collect_json_objects(result_df, "titles") == [
        {"French": "Le Film", "Hangul": None},
        None,
    ]


def test_highest_priority_synonym_is_used_even_if_null(spark):
    pages_df = make_pages(
        spark,
        {"Writer(s)": "A", "Screenplay by": "B", "Story by": "C", "year": 1999},
        {"Release date": "A", "Release Date": "B", "Released": ["C"]},
        {"Director": "A", "Directed by": None},
    )
    assert collect_json_objects(records.merge_synonyms(pages_df, KEY_SYNONYMS)) == [
        {"Writer(s)": "C", "year": 1999},
        {"Release date": ["C"]},
        {"Director": None},
    ]


def test_key_with_exactly_90_percent_nulls_is_dropped(spark):
    pages_df = make_pages(
        spark, {"two": "", "one": "x", "none": None}, {"two": []}, *[{}] * 8
    )
    assert records.get_dense_keys(records.profile_nulls(pages_df)) == ["two"]


def test_colliding_and_dotted_keys_become_separate_columns(spark):
    record = {"Budget": "1", "budget": "2", "Prod. code": ["3"], "record_pos": "4"}
    wide_df = records.records_to_table(
        make_pages(spark, record).drop("record_json"), list(record)
    )
    assert wide_df.first().asDict() == {
        "record_pos": 0,
        "Budget": ["1"],
        "budget_2": ["2"],
        "Prod. code": ["3"],
        "record_pos_2": ["4"],
    }


def test_full_table_adds_dense_keys_and_drops_parsed_source_fields(spark):
    film = {"Budget": "$2 million", "budget": "low", "Length": "9 m", "French": "F"}
    films = [
        film | {"Directed by": "A", "imdb_link": f"tt000000{n}"} for n in range(10)
    ]
    full_df = clean_films_with_extra_columns(
        make_pages(spark, films[0] | {"rare": "x"}, *films)
    ).orderBy("record_pos")
    fixed_columns = clean_films(make_pages(spark, *films)).columns

    first_row = full_df.first().asDict()
    assert (first_row["budget"], first_row["running_time"], first_row["composers"]) == (
        2e6,
        9,
        None,
    )
    extra_fields = {
        name: value for name, value in first_row.items() if name not in fixed_columns
    }
    assert extra_fields == {"alt_titles": [("French", "F")], "budget_2": ["low"]}


def test_full_table_matches_fixed_schema_table_on_shared_columns(spark, odd_dir):
    fixed_df = clean_films(read_raw_pages(spark, odd_dir))
    full_df = clean_films_with_extra_columns(read_pages(spark, odd_dir))
    assert_same_rows(full_df.select(*fixed_df.columns), fixed_df.collect())


def test_json_directory_scan_preserves_order_and_quarantines_invalid_input(
    spark, tmp_path
):
    # The malformed files are synthetic test data.
    valid_array = '\ufeff[{"k": 1}, null,\n "oops", {}]'
    files = {"a": valid_array, "b": '[{"k": 2}, {"k"', "c": "[]", "d": "{}"}
    for file_name, text in files.items():
        (tmp_path / file_name).write_text(text, encoding="utf-8")
    accepted_df, quarantined_df = scan_json_records(spark, str(tmp_path))

    file_name = substring_index("source_file", "/", -1)
    assert_same_rows(
        accepted_df.select(file_name, "element_no", "record_json"),
        [("a", 1, '{"k":1}'), ("a", 4, "{}")],
    )
    assert_same_rows(
        quarantined_df.select(file_name, "element_no", "raw_text", "reason"),
        [
            ("a", 2, "null", "element is not a JSON object"),
            ("a", 3, '"oops"', "element is not a JSON object"),
            ("b", None, files["b"], "file is not one JSON array"),
            ("d", None, "{}", "file is not one JSON array"),
        ],
    )


def test_json_lines_scan_preserves_order_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    input_records = [{"n": n} for n in range(200)]
    (tmp_path / "scrape.jsonl").write_text(
        "\n".join([*map(json.dumps, input_records), "", "[1]"])
    )
    accepted_df, quarantined_df = scan_json_lines(spark, str(tmp_path))

    assert accepted_df.rdd.getNumPartitions() > 3
    assert collect_json_objects(accepted_df) == input_records
    assert_same_rows(
        quarantined_df.drop("source_file"), [("[1]", "line is not a JSON object")]
    )


def test_pruned_table_has_exactly_the_retained_columns(spark, odd_dir, tmp_path):
    prune_sparse_columns(spark, odd_dir, str(tmp_path))
    wide_df = TableStore(spark, str(tmp_path)).read(PRUNED_FILMS)
    rows = wide_df.collect()
    assert_same_rows(pruned_film_records(spark, odd_dir), rows)

    profile = [
        (
            name.removesuffix("_2"),
            len(rows),
            sum(row[name] is None for row in rows),
            True,
        )
        for name in wide_df.drop("record_pos").columns
    ]
    expected_profile = run_sql_definition(odd_dir, "prune_sparse_columns")
    assert_same_rows(
        profile, [column.values() for column in expected_profile if column["kept"]]
    )
