"""Test the skew-resistant operators against brute-force results on heavily skewed inputs."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from reelstitch.operators import cooccurrence, joins, ordering
from reelstitch.operators.blocking import join_by_blocks
from reelstitch.operators.diff import find_changed_rows
from reelstitch.operators.fuzzy import join_within_one_edit
from reelstitch.operators.joins import inner_join_suffixed, many_to_many_join
from reelstitch.operators.minhash import find_similar_sets
from reelstitch.operators.tables import fill_sentinel
from tests.support import assert_same_rows, make_df


@pytest.fixture(scope="module")
def groups_of():
    rng, item_groups = Random(0), defaultdict(set)
    for group, size in enumerate([55, 40, 35, 20] + [1, 2, 3, 5] * 30):
        for item in rng.sample(range(60), size):
            item_groups[item].add(group)
    return dict(item_groups)


def make_memberships(spark, item_groups):
    rows = [
        (item, group, group % 7 or None)
        for item in item_groups
        for group in item_groups[item]
    ]
    return make_df(spark, "item int, group int, year int", rows)


def test_join_is_null_safe_and_suffixes_duplicate_columns(spark):
    left = make_df(spark, "key string, v int", [("a", 1), (None, 2)])
    right = make_df(
        spark, "key string, v int", [("a", 3), ("a", 4), (None, 5), ("", 6)]
    )
    joined = inner_join_suffixed(left, right, "key", ("_l", "_r"))
    assert joined.columns == ["key", "v_l", "v_r"]
    assert_same_rows(joined, [("a", 1, 3), ("a", 1, 4), (None, 2, 5)])


def test_fill_sentinel_replaces_only_sentinel_values(spark):
    df = make_df(spark, "a int, b int", [(0, 7), (5, 7), (None, 7), (0, None)])
    filled = fill_sentinel(df, {"a": ("a", "b")})
    assert_same_rows(filled, [(7, 7), (5, 7), (None, 7), (None, None)])


def test_diff_ignores_floating_point_error(spark):
    schema = "k int, x double, names array<string>"
    old = make_df(
        spark, schema, [(1, 8.2 * 1e6, None), (2, 0.0, ["a", "b"]), (3, 1.0, [])]
    )
    new = make_df(
        spark, schema, [(1, 8.2e6, None), (2, None, ["b", "a"]), (4, 1.0, [])]
    )
    assert_same_rows(
        find_changed_rows(old, new, "k").select("k", "change_type", "changed_columns"),
        [(2, "changed", ["x", "names"]), (3, "removed", []), (4, "added", [])],
    )


@pytest.mark.parametrize("strategy", ["merge", "broadcast"])
@pytest.mark.parametrize("arranged", [list, reversed])
def test_salting_distributes_hot_key_on_either_join_side(spark, strategy, arranged):
    left = [(max(n - 3999, 0), n) for n in range(4020)]
    right = [(0, "a"), (0, "b"), (5, "c"), (99, "d")]
    skewed_df = make_df(spark, "key int, n int", left).hint(strategy)
    join_inputs = arranged([skewed_df, make_df(spark, "key int, tag string", right)])
    joined = many_to_many_join(*join_inputs, ["key"])
    rows = joined.select(
        "key", "n", "tag", spark_partition_id().alias("task")
    ).collect()

    expected = [
        (key, n, tag) for key, n in left for right_key, tag in right if key == right_key
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_functions_span_slice_boundaries(spark, wide_shuffles, keys):
    rng = Random(1)
    key_values = ["hot"] * 6 + ["a", None]
    rows = [(rng.choice(key_values), n, rng.choice([1, 5, None])) for n in range(300)]
    groups = ordering.OrderedGroups(keys, ["n"])
    sliced = groups.slice(make_df(spark, "key string, n int, v int", rows))
    assert sliced.filter("key = 'hot'").select(ordering.SLICE).distinct().count() > 3

    v = col("v")
    annotated = groups.annotate(
        sliced.filter("n NOT BETWEEN 100 AND 220"),
        before=ordering.sum_preceding(v),
        after=ordering.sum_following(v),
        previous=ordering.lag_value(v),
        following=ordering.lead_value(v),
    )
    filtered_rows = [row for row in rows if not 100 <= row[1] <= 220]
    expected = []
    for key, n, value in filtered_rows:
        group_rows = [row for row in filtered_rows if not keys or row[0] == key]
        preceding = [None] + [row[2] for row in group_rows if row[1] < n]
        following = [row[2] for row in group_rows if row[1] > n] + [None]
        sums = sum(filter(None, preceding)), sum(filter(None, following))
        expected.append((key, n, value, *sums, preceding[-1], following[0]))
    assert_same_rows(annotated.drop(ordering.SLICE), expected)


def test_flagged_values_average_to_exact_median(spark, wide_shuffles):
    rng = Random(2)
    samples = {
        n: [float(rng.randrange(n)) for _ in range(n)] for n in (1, 2, 7, 8, 400)
    }
    rows = [
        (key, *count)
        for key, values in samples.items()
        for count in Counter(values).items()
    ]
    counts = make_df(spark, "key int, v double, n int", rows)
    flagged = ordering.flag_median_values(counts, ["key"], "v", "n")
    assert_same_rows(
        flagged.filter("is_middle").groupBy("key").avg("v"),
        [(key, median(values)) for key, values in samples.items()],
    )


@pytest.mark.parametrize(
    ("min_shared", "large_group"), [(1, 1), (2, 30), (3, 1), (3, 100)]
)
def test_frequent_pairs_are_exact(
    spark, groups_of, min_shared, large_group, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "LARGE_GROUP", large_group)
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_LANE", 2000)
    expected = []
    for a, b in combinations(sorted(groups_of), 2):
        shared = groups_of[a] & groups_of[b]
        years = [group % 7 for group in shared if group % 7] or [None]
        if len(shared) >= min_shared:
            counts = len(groups_of[a]), len(groups_of[b]), len(shared)
            expected.append((a, b, *counts, min(years), max(years)))
    pairs = cooccurrence.find_frequent_pairs(
        make_memberships(spark, groups_of), min_shared, span="year"
    )
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize("large_group", [1, 30, 100])
def test_cooccurring_item_counts_are_exact(spark, groups_of, large_group, monkeypatch):
    monkeypatch.setattr(cooccurrence, "LARGE_GROUP", large_group)
    expected = [
        (
            item,
            sum(bool(groups & other_groups) for other_groups in groups_of.values()) - 1,
        )
        for item, groups in groups_of.items()
    ]
    assert_same_rows(
        cooccurrence.count_cooccurring_items(make_memberships(spark, groups_of)),
        expected,
    )


def test_cooccurrence_avoids_self_join_on_very_large_groups(spark):
    # A self-join on either large group would produce 40 billion rows.
    large_groups = spark.range(200_000).selectExpr(
        "id AS item", "explode(array(0, 1)) AS group"
    )
    members = large_groups.union(spark.range(2).selectExpr("id", "2"))
    assert_same_rows(cooccurrence.find_frequent_pairs(members, 3), [(0, 1, 3, 3, 3)])
    counts = cooccurrence.count_cooccurring_items(members)
    assert_same_rows(counts.select("n_partners").distinct(), [(199_999,)])


def test_cooccurrence_avoids_self_join_on_many_large_groups(spark):
    members = spark.range(500_000).selectExpr("id AS item", "id % 100 AS group")
    members = members.union(members.withColumn("group", -1 - col("item") % 250_000))
    assert cooccurrence.find_frequent_pairs(members, 2).count() == 250_000
    counts = cooccurrence.count_cooccurring_items(members)
    assert_same_rows(counts.select("n_partners").distinct(), [(4999,)])


def test_nearest_items_are_exact_with_many_ties(spark, groups_of):
    sets = groups_of | {100 + n: groups_of[n % 3] for n in range(45)}
    sets |= {200 + n: groups_of[0] | {1000 + n} for n in range(15)}
    expected = []
    for item, groups in sets.items():
        shared = {other: len(groups & sets[other]) for other in sets if other != item}
        ranked = sorted(
            (-Fraction(n * n, len(sets[o])), o, n) for o, n in shared.items() if n >= 3
        )
        for rank, (_, other, n) in enumerate(ranked[:10], 1):
            expected.append(
                (item, rank, other, n, n / math.sqrt(len(groups) * len(sets[other])))
            )
    members = make_memberships(spark, sets).drop("year")
    assert_same_rows(cooccurrence.find_nearest_items(members, 3, 10), expected)


def test_nearest_items_avoids_pair_explosion_when_groups_contain_all_items(spark):
    members = spark.range(100_000).selectExpr(
        "id AS item", "explode(array(0, 1, 2)) AS group"
    )
    nearest = cooccurrence.find_nearest_items(members, 3, 10)
    summary = nearest.agg(F.count("*"), F.max("other"), F.min("similarity"))
    assert_same_rows(summary, [(1_000_000, 10, 1.0)])


def test_salting_handles_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_LANE", 5 * joins.MANY_TO_MANY)
    df = spark.range(1500 * 40).selectExpr("id", "id % 1500 AS key")
    keys = spark.range(1500).toDF("key")
    joined = joins.SaltedTable(df, ["key"], joins.MANY_TO_MANY).join(keys)
    grouped = joined.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats = grouped.agg(F.count("*"), count_distinct("task") > 1).drop("key")
    assert_same_rows(key_stats, [(40, True)] * 1500)


def generate_single_edits(text, alphabet):
    edits = product(range(len(text) + 1), ["", *alphabet], [0, 1])
    return {
        text[:i] + inserted + text[i + n_deleted :] for i, inserted, n_deleted in edits
    }


def test_fuzzy_join_finds_all_pairs_within_one_edit(spark):
    alphabet = "a𐐨"
    short_texts = {
        "".join(chars) for n in range(1, 5) for chars in product(alphabet, repeat=n)
    }
    seeds = ["".join(Random(n).choices(alphabet, k=n)) for n in (7, 8, 9, 16, 45)]
    texts = short_texts.union(
        *(generate_single_edits(seed, alphabet) for seed in seeds)
    )
    left = make_df(spark, "a string", [(text,) for text in texts])
    assert_same_rows(
        join_within_one_edit(left, left.toDF("b"), "a", "b").select(
            "a", "b", "distance"
        ),
        [
            (a, b, int(a != b))
            for a in texts
            for b in generate_single_edits(a, alphabet) & texts
        ],
    )


def test_block_join_does_not_truncate_large_blocks(spark):
    df = make_df(spark, "block bigint, n int", [(int(n >= 600), n) for n in range(602)])
    pairs = join_by_blocks(df.filter("n > 597"), df).select("probe.n", "found.n")
    assert_same_rows(
        pairs, [*product([598, 599], range(600)), *product([600, 601], repeat=2)]
    )


def test_minhash_finds_similar_sets_when_all_sets_share_a_member(spark):
    sets = {}
    for pair in range(100):
        members = range(1000 * pair, 1000 * pair + 39)
        sets[2 * pair], sets[2 * pair + 1] = {-1, *members[:25]}, {-1, *members[14:]}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    matches = find_similar_sets(
        make_df(spark, "set_id int, member int", rows), 20, 0.15
    ).collect()

    assert len(matches) >= 95
    assert {(row.set_b - row.set_a, *row[2:]) for row in matches} == {(1, 26, 26, 0.3)}
