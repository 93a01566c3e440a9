"""Test iterative jobs against pure Python reference implementations that enumerate every edge."""

from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelstitch.operators import graph, joins
from reelstitch.plans.network.identity import film_identity_clusters
from reelstitch.plans.network.people import (
    collaboration_distance,
    people_influence_rank,
)
from reelstitch.plans.ratings import bias
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    make_df,
)


def shortest_path_lengths(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def build_collaboration_graph(data_dir):
    casts = defaultdict(list)
    edges = defaultdict(Counter)
    for row in run_sql_definition(data_dir, "cast_members"):
        casts[row["kaggle_id"]].append(row["person"])
    for cast in casts.values():
        for person, partner in permutations(cast, 2):
            edges[person][partner] += 1
    return edges


def test_identity_clusters(spark, odd_dir):
    node_keys = {
        ("scraped", page["record_pos"]): (page["imdb_id"], page["url"])
        for page in run_sql_definition(odd_dir, "film_pages")
        if page["file_no"] is None
    }
    for row in run_sql_definition(odd_dir, "clean_metadata"):
        node_keys["metadata", row["line_no"]] = row["imdb_id"], row["id"]

    def shares_key(a, b):
        return any(
            x == y and x not in (None, "") for x, y in zip(node_keys[a], node_keys[b])
        )

    neighbours = {a: [b for b in node_keys if shares_key(a, b)] for a in node_keys}
    clusters = {node: shortest_path_lengths(node, neighbours) for node in node_keys}
    expected = [
        (*node, *min(cluster), len(cluster)) for node, cluster in clusters.items()
    ]
    assert_same_rows(film_identity_clusters(spark, odd_dir), expected)


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = [*chain, *star, (2000, 2000)]
    labels = graph.connected_components(
        make_df(spark, "node int, neighbour int", edges)
    )
    stats = labels.groupBy("component").agg(F.min("node"), F.max("node"), count("*"))
    assert_same_rows(
        stats.drop("component"), [(0, 300, 301), (1000, 1299, 300), (2000, 2000, 1)]
    )


def test_influence_rank_matches_weighted_pagerank(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_LANE", 10)
    edges = build_collaboration_graph(odd_dir)
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(20):
        scores = {
            person: 0.15 / len(edges)
            + 0.85
            * sum(
                scores[other] * n / edges[other].total()
                for other, n in partners.items()
            )
            for person, partners in edges.items()
        }
    expected = [(person, len(edges[person]), score) for person, score in scores.items()]
    assert_same_rows(people_influence_rank(spark, odd_dir), expected)


def test_collaboration_distance(spark, odd_dir):
    n_films = Counter(
        row["person"] for row in run_sql_definition(odd_dir, "cast_members")
    )
    source = min(n_films, key=lambda person: (-n_films[person], person))
    distances = shortest_path_lengths(source, build_collaboration_graph(odd_dir))
    expected = [(person, n, distances.get(person)) for person, n in n_films.items()]
    assert_same_rows(collaboration_distance(spark, odd_dir), expected)


def test_shortest_distances_traverse_full_chain_across_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(graph, "LEVELS_PER_CHECKPOINT", 4)
    chain = [(n + offset, n) for n in range(9) for offset in (0, 1)]
    members = make_df(spark, "item int, group int", [*chain, (50, 50), (51, 50)])
    assert_same_rows(
        graph.compute_shortest_distances(members, col("item") == 0),
        [(n, n) for n in range(10)],
    )


def test_debiased_scores(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_LANE", 20)
    by_film = defaultdict(dict)
    by_user = defaultdict(dict)
    for row in run_sql_definition(odd_dir, "current_ratings"):
        user, film = row["user_id"], row["movie_id"]
        by_film[film][user] = by_user[user][film] = row["rating"]
    mean = fmean(rating for ratings in by_film.values() for rating in ratings.values())

    def estimate_biases(groups, fixed_biases):
        return {
            key: sum(
                r - mean - fixed_biases.get(other, 0) for other, r in ratings.items()
            )
            / (len(ratings) + 5)
            for key, ratings in groups.items()
        }

    user_biases = {}
    for _ in range(10):
        film_biases = estimate_biases(by_film, user_biases)
        user_biases = estimate_biases(by_user, film_biases)
    expected = [
        (f, len(r), fmean(r.values()), mean + film_biases[f])
        for f, r in by_film.items()
    ]
    assert_same_rows(bias.debiased_film_scores(spark, odd_dir), expected)


def test_bias_fitting_uses_rating_lists_and_is_independent_of_block_count(
    spark, monkeypatch
):
    ratings = spark.range(2000).selectExpr(
        "id DIV 10 AS user_id",
        "id % 13 AS movie_id",
        "double(1 + id * id % 7 % 5) AS rating",
    )
    expected = bias.fit_biases(ratings, 2).users.collect()
    monkeypatch.setattr(bias, "RATINGS_PER_BLOCK", 90)
    user_biases = bias.fit_biases(ratings, 2).users
    assert "Range" not in get_physical_plan(
        user_biases
    ), "a step reads the single ratings"
    assert_same_rows(user_biases, expected)
