"""Test that models beat baselines on held-out data and return complete output on edge cases."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, year

from reelstitch.jobs import JOBS
from reelstitch.learning import raters, record_matching
from reelstitch.learning.catalog_gaps import estimate_revenue
from reelstitch.learning.training import fit_match_probability, build_weighted_examples
from reelstitch.operators import joins
from reelstitch.plans.catalog.reconcile import read_films
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    make_df,
)


@pytest.fixture(params=["sample", "odd"])
def has_signal(request):
    """Return whether the dataset has a learnable signal; the edge-case tables are noise."""
    return request.param == "sample"


@pytest.fixture
def data_dir(has_signal, data_root, odd_dir):
    return f"{data_root}/sf0.01" if has_signal else odd_dir


def is_recent(film):
    return (film["release_date"] or date.min).year >= 2015


def load_main_genres(data_dir):
    return {
        row["kaggle_id"]: row["entry_name"]
        for row in run_sql_definition(data_dir, "film_attributes")
        if (row["attribute_name"], row["entry_no"]) == ("genres", 1)
    }


def split_ratings(data_dir):
    """Return training ratings by user and film, and each active user's held-out (film, rating)."""
    training = defaultdict(dict)
    rows = run_sql_definition(data_dir, "current_ratings")
    for row in sorted(rows, key=lambda row: (row["rated_at"], row["movie_id"])):
        training[row["user_id"]][row["movie_id"]] = row["rating"]
    return training, {
        user: rated.popitem() for user, rated in training.items() if len(rated) >= 5
    }


def test_predicted_ratings(spark, data_dir, has_signal):
    training, held_out = split_ratings(data_dir)
    rows = JOBS["predict_held_out_ratings"](spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows], [(user, *last) for user, last in held_out.items()]
    )
    assert all(0.5 <= row.predicted_rating <= 5 for row in rows)
    if has_signal:
        mean = fmean(rating for rated in training.values() for rating in rated.values())
        labels = [row.rating for row in rows]
        error = math.dist(labels, [row.predicted_rating for row in rows])
        assert error <= 0.9 * math.dist(labels, [mean] * len(rows))


def test_recommendations(spark, data_dir, has_signal):
    training, held_out = split_ratings(data_dir)
    catalog = {
        film["kaggle_id"] for film in run_sql_definition(data_dir, "keyed_catalog")
    }
    recommendations = defaultdict(list)
    for row in sorted(JOBS["recommend_films"](spark, data_dir).collect()):
        recommendations[row.user_id].append(row)

    assert set(recommendations) <= set(held_out)
    popularity = Counter(film for rated in training.values() for film in rated)
    baseline = sorted(catalog, key=lambda film: (-popularity[film], film))
    hits = baseline_hits = 0
    for user, (target, _) in held_out.items():
        candidates, rows = catalog - set(training[user]), recommendations[user]
        films = {row.kaggle_id for row in rows}
        assert films <= candidates and len(films) == min(10, len(candidates))
        assert [row.list_rank for row in rows] == list(range(1, len(films) + 1))
        assert rows == sorted(rows, key=lambda row: -row.score)
        hits += target in films
        baseline_hits += target in islice(
            (film for film in baseline if film in candidates), 10
        )
    assert hits > 1.2 * baseline_hits or not has_signal


def test_taste_segments(spark, data_dir, has_signal):
    main_genres = load_main_genres(data_dir)
    rated = defaultdict(Counter)
    for row in run_sql_definition(data_dir, "current_ratings"):
        if row["movie_id"] in main_genres:
            rated[row["user_id"]][main_genres[row["movie_id"]]] += 1
    rows = JOBS["rater_taste_segments"](spark, data_dir).collect()

    active = [
        (user, counts.total()) for user, counts in rated.items() if counts.total() >= 10
    ]
    assert_same_rows([row[:2] for row in rows], active)
    genres = set(main_genres.values())
    profiles = np.array(
        [[rated[row.user_id][g] / row.n_ratings for g in genres] for row in rows]
    )
    segments = np.array([row.segment_no for row in rows])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segments]
    )
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert set(segments) <= set(range(1, 9))
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert np.mean(distances**2) <= 0.6 * profiles.var(axis=0).sum() or not has_signal


def test_revenue_estimates(spark, data_dir, has_signal):
    expected, train_labels = [], []
    for film in run_sql_definition(data_dir, "keyed_catalog"):
        if not (film["revenue"] or 0) > 0:
            expected.append((film["kaggle_id"], "missing", None))
        elif is_recent(film):
            expected.append((film["kaggle_id"], "test", film["revenue"]))
        else:
            train_labels.append(film["revenue"])
    rows = JOBS["estimate_missing_revenue"](spark, data_dir).collect()

    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row.estimated_revenue < math.inf for row in rows)
    test_rows = [row for row in rows if row.split_name == "test"]
    error = median(
        abs(math.log(row.estimated_revenue / row.revenue)) for row in test_rows
    )
    baseline_error = median(
        abs(math.log(median(train_labels) / row.revenue)) for row in test_rows
    )
    assert error <= 0.75 * baseline_error or not has_signal


def test_held_out_revenues_do_not_leak_into_training(spark, odd_dir):
    films = read_films(spark, odd_dir)
    factor = when(year("release_date") >= 2015, 1000).otherwise(1)
    original, inflated = (
        dict(estimate_revenue(df).select("kaggle_id", "estimated_revenue").collect())
        for df in (films, films.withColumn("revenue", col("revenue") * factor))
    )
    assert inflated == pytest.approx(original)


def test_genre_predictions(spark, data_dir, has_signal):
    main_genres = load_main_genres(data_dir)
    expected = []
    train_counts = Counter()
    for film in run_sql_definition(data_dir, "keyed_catalog"):
        genre = main_genres.get(film["kaggle_id"])
        if genre and not is_recent(film):
            train_counts[genre] += 1
        else:
            expected.append((film["kaggle_id"], "test" if genre else "missing", genre))
    rows = JOBS["predict_missing_genre"](spark, data_dir).collect()

    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted_genre for row in rows} <= set(train_counts)
    [(top_genre, _)] = train_counts.most_common(1)
    gain = fmean(
        (r.genre == r.predicted_genre) - (r.genre == top_genre) for r in rows if r.genre
    )
    assert gain >= 0.2 or not has_signal


def test_record_matching(spark, data_dir, has_signal):
    films = {
        film["record_pos"]: film
        for film in run_sql_definition(data_dir, "clean_scraped_records")
    }
    imdb_ids = {
        row["line_no"]: row["imdb_id"]
        for row in run_sql_definition(data_dir, "clean_metadata")
    }
    pairs = run_sql_definition(data_dir, "match_sources")
    linked = {
        pair["record_pos"] for pair in pairs if pair["imdb_id"] and not pair["rejected"]
    }
    rows = JOBS["learned_record_matching"](spark, data_dir).collect()

    expected = [(position, "unlinked") for position in films.keys() - linked]
    expected += [
        (position, "test") for position in linked if is_recent(films[position])
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    for _, _, line_no, confidence in rows:
        assert confidence is None if line_no is None else 0 <= confidence <= 1
    test_rows = [row for row in rows if row.split_name == "test"]
    correct = [
        imdb_ids.get(row.line_no) == films[row.record_pos]["imdb_id"]
        for row in test_rows
    ]
    assert fmean(correct) >= 0.85 or not has_signal


def test_suggests_synonyms_for_renamed_keys(spark, data_root):
    rows = JOBS["suggest_key_synonyms"](spark, f"{data_root}/sf0.01").collect()
    expected = {
        "Box-office": "Box office",
        "Countries": "Country",
        "Production company": "Production company(s)",
        "Release dates": "Release date",
        "Running Time": "Running time",
        "Greek": "alt_titles",
        "Genre": None,
        "year": None,
    }
    suggested = {row.field_name: row.suggested_field for row in rows}
    assert {key: suggested[key] for key in expected} == expected
    assert "Directed by" not in suggested


@pytest.mark.parametrize("n_namesakes", [49, 50, 3000])
def test_match_is_independent_of_duplicate_title_count(spark, tmp_path, n_namesakes):
    def make_row(n, release_date):
        fields = {"line_no": n, "adult": "False", "budget": str(n), "title": "Home"}
        return fields | {
            "imdb_id": f"tt{n:07}",
            "release_date": release_date,
            "runtime": "100",
        }

    page = {
        "Director": "A",
        "imdb_link": "broken",
        "title": "Home",
        "Length": "101 min",
    }
    page |= {"Released": "December 20, 2016", "Budget": "$9,000"}
    metadata = [make_row(n, f"{1950 + n % 60}-06-01") for n in range(n_namesakes)]
    tables = {"scraped_films": [(0, json.dumps(page))]}
    path = write_tables(
        tmp_path, film_metadata=[*metadata, make_row(9000, "2017-01-05")], **tables
    )
    assert JOBS["learned_record_matching"](spark, path).first().line_no == 9000


def test_untitled_page_matches_by_date_when_runtime_differs_or_is_missing(
    spark, tmp_path
):
    def make_row(n):
        fields = {
            "line_no": n,
            "adult": "False",
            "imdb_id": f"tt{n:07}",
            "title": "Home",
        }
        measures = {"runtime": "102", "budget": "9000", "revenue": "50000"}
        return fields | measures | {"release_date": f"201{n}-12-20"}

    def make_page(n, extra):
        # These synthetic links reference IMDb IDs that are absent from the metadata.
        link = f"https://films.example/title/tt999999{n}/"
        fields = {
            "Director": "A",
            "imdb_link": link,
            "Released": f"December 20, 201{n}",
        }
        return n, json.dumps(
            fields | {"Budget": "$9,000", "Box office": "$50,000"} | extra
        )

    pages = [make_page(1, {"Length": "101 min"}), make_page(2, {})]
    path = write_tables(
        tmp_path, film_metadata=[make_row(1), make_row(2)], scraped_films=pages
    )
    matches = JOBS["learned_record_matching"](spark, path)
    assert_same_rows(matches.select("record_pos", "line_no"), [(1, 1), (2, 2)])


def test_same_date_candidate_pairs_are_scored_without_materializing(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    materialize = record_matching.materialize

    def materialize_spy(df):
        row_counts.append((materialized := materialize(df)).count())
        return materialized

    def make_row(n):
        fields = {"line_no": n, "adult": "False", "imdb_id": f"tt{n:07}"}
        return fields | {
            "release_date": "2016-12-20",
            "budget": str(2**n),
            "runtime": "90",
        }

    def make_page(n):
        # These synthetic links reference IMDb IDs that are absent from the metadata.
        fields = {"Director": "A", "imdb_link": f"tt9{n:06}", "Length": "90 min"}
        return json.dumps(
            fields | {"Released": "December 20, 2016", "Budget": f"${2**n:,}"}
        )

    monkeypatch.setattr(record_matching, "materialize", materialize_spy)
    ids = range(10, 40)
    pages = [(n, make_page(n)) for n in ids]
    path = write_tables(
        tmp_path, film_metadata=list(map(make_row, ids)), scraped_films=pages
    )
    matches = JOBS["learned_record_matching"](spark, path)
    assert_same_rows(matches.select("record_pos", "line_no"), zip(ids, ids))
    assert max(row_counts) == len(ids)


def test_weighted_and_repeated_examples_fit_equivalent_models(spark):
    counts = [(1, True, 3000), (1, False, 500), (-1, False, 250_000), (-1, True, 20)]
    counts_df = make_df(spark, "sign int, same boolean, count int", counts)
    examples = counts_df.withColumn("copy", explode(sequence(lit(1), "count")))
    unweighted_prob = fit_match_probability(examples, ["sign"], col("same"))
    weighted_df = build_weighted_examples(counts_df)
    weighted_prob = fit_match_probability(
        weighted_df, ["sign"], col("same"), col("weight")
    )
    assert (
        counts_df.agg(F.max(F.abs(unweighted_prob - weighted_prob))).first()[0] < 1e-5
    )


def test_genre_profile_partitions_scale_with_rating_count(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "GROUPED_ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    film = read_films(spark, odd_dir).filter(
        col("kaggle_id") == min(load_main_genres(odd_dir))
    )
    films = film.withColumn("kaggle_id", explode(sequence(lit(0), lit(9))))
    ratings = spark.range(300 * cores).selectExpr(
        "id DIV 10 AS user_id",
        "id % 10 AS movie_id",
        "4D AS rating",
        "id AS rated_epoch",
    )
    profiles = raters._build_genre_profiles(films, ratings)
    assert_same_rows(profiles, [(user, 10, [1.0]) for user in range(30 * cores)])
    assert profiles.rdd.getNumPartitions() == 3 * cores


def test_candidate_films_are_not_shuffled_after_exploding(spark, odd_dir, monkeypatch):
    expected = JOBS["recommend_films"](spark, odd_dir).collect()
    monkeypatch.setattr(joins, "GROUPED_ROWS_PER_TASK", 200)
    df = JOBS["recommend_films"](spark, odd_dir)
    assert (
        re.findall("Generate inline|Exchange", get_physical_plan(df))[0]
        == "Generate inline"
    )
    assert_same_rows(df, expected)
