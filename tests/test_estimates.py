"""Test that approximate jobs stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from reelstitch.jobs import JOBS
from tests.support import assert_same_rows, run_sql_definition


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def load_valid_ratings(data_dir):
    return [
        row for row in run_sql_definition(data_dir, "typed_ratings") if row["is_valid"]
    ]


def test_distinct_raters(spark, data_dir):
    raters = defaultdict(list)
    for row in load_valid_ratings(data_dir):
        for key in product([row["movie_id"], None], [row["rated_year"], None]):
            raters[key].append(row["user_id"])
    rows = JOBS["approx_distinct_raters"](spark, data_dir).collect()

    counts = [(*key, len(users)) for key, users in raters.items()]
    assert_same_rows([row[:3] for row in rows], counts)
    for row in rows:
        assert row.approx_users == pytest.approx(
            len(set(raters[row[:2]])), rel=0.05, abs=2
        )


def test_heavy_hitters(spark, data_dir):
    ratings = load_valid_ratings(data_dir)
    totals = Counter(row["rated_year"] for row in ratings)
    counts = Counter((row["rated_year"], row["movie_id"]) for row in ratings)
    expected = [
        (y, film, totals[y], n)
        for (y, film), n in counts.items()
        if 500 * n >= totals[y]
    ]
    assert_same_rows(JOBS["heavy_hitter_films"](spark, data_dir), expected)


def test_key_cardinality(spark, data_dir):
    field_values = defaultdict(list)
    for row in run_sql_definition(data_dir, "scraped_cells"):
        field_values[row["field_name"]].append(row["cell_text"])
    rows = JOBS["approx_key_cardinality"](spark, data_dir).collect()

    exact = [
        (key, len(cells), max(map(len, cells))) for key, cells in field_values.items()
    ]
    assert_same_rows([row[:3] for row in rows], exact)
    for row in rows:
        assert row.approx_values == pytest.approx(
            len(set(field_values[row.field_name])), rel=0.05
        )


def test_catalog_quantiles(spark, data_dir):
    films = run_sql_definition(data_dir, "keyed_catalog")
    groups = defaultdict(list)
    for film, measure in product(films, ["runtime", "budget", "revenue"]):
        decade = film["release_date"] and film["release_date"].year // 10 * 10
        if (film[measure] or 0) > 0:
            groups[measure, decade].append(film[measure])
    rows = JOBS["approx_catalog_quantiles"](spark, data_dir).collect()

    counts = [
        (*key, pct, len(groups[key])) for key in groups for pct in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:4] for row in rows], counts)
    for measure, decade, pct, n, estimate in rows:
        values = groups[measure, decade]
        assert estimate in values
        assert sum(value < estimate for value in values) <= n * (pct + 1) / 100 + 1
        assert sum(value <= estimate for value in values) >= n * (pct - 1) / 100 - 1


def test_shared_audience(spark, data_dir):
    audiences = defaultdict(set)
    for row in load_valid_ratings(data_dir):
        audiences[row["movie_id"]].add(row["user_id"])
    eligible = sorted(
        (film, users) for film, users in audiences.items() if len(users) >= 20
    )
    exact = {
        (a, b): (len(x), len(y), len(x & y) / (len(x) + len(y) - len(x & y)))
        for (a, x), (b, y) in combinations(eligible, 2)
    }
    rows = JOBS["approx_shared_audience"](spark, data_dir).collect()

    retrieved = {row[:2] for row in rows}
    similar_pairs = {pair for pair, (_, _, jaccard) in exact.items() if jaccard >= 0.3}
    assert len(retrieved & similar_pairs) >= 0.9 * len(similar_pairs) > 0
    assert_same_rows(
        rows, [(*pair, *exact[pair]) for pair in retrieved if exact[pair][2] >= 0.15]
    )
