import math
import random
from collections import defaultdict
from itertools import cycle

import pytest

from reelstitch.llm.mixing import apply_mixture, weights_from_table, plan_mixture
from reelstitch.llm.queries import source_mixture, plan_standard_mixture
from tests.llm.corpora import (
    tokenize_on_ascii_whitespace,
    make_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, make_df


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        allocations = {
            s: budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        capped = {s: 2.0 * sizes[s] for s in uncapped if allocations[s] > 2 * sizes[s]}
        if not capped:
            return targets | allocations
        targets |= capped


def expected_sizes(rows):
    sizes = defaultdict(int)
    for _, text, _, source, *_ in rows:
        sizes[source] += len(tokenize_on_ascii_whitespace(text))
    targets = expected_targets(sizes)
    return [
        (r[0], len(tokenize_on_ascii_whitespace(r[1])), sizes[r[3]], targets[r[3]])
        for r in rows
    ]


def check_plan(plan_df, max_copies):
    """Check sampling rates and copy counts against the targets, and return the rows by source."""
    by_source = defaultdict(list)
    for row in plan_df.collect():
        assert 0 <= row.copies <= max_copies and abs(row.copies - row.rate) <= 1
        by_source[row.source].append(row)
    for rows in by_source.values():
        target = rows[0].target
        max_size = max(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5, abs=0.6
        )
        assert (
            abs(sum(row.copies * row.size for row in rows) - target)
            <= max_size / 2 + 0.5
        )
    return by_source


def test_sample_meets_targets_with_exponentially_tilted_rates(
    spark, sample_dir, sample
):
    plan_df = source_mixture(spark, sample_dir)
    sizes_df = plan_df.select("doc_id", "size", "source_size", "target")
    assert_same_rows(sizes_df, expected_sizes(sample.collect()))
    for rows in check_plan(plan_df, 2).values():
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
        tilts = [
            math.log(r.rate / (2 - r.rate)) / r.size
            for r in rows
            if 0.01 < r.rate < 1.99
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_deterministic_across_partitionings(spark, configure, wide_shuffles):
    rng = random.Random(11)
    sources = ["hot"] * 20 + ["Ａ", "\U0001f600", "Z", "a", None, *map(str, range(30))]
    rows = [
        (n, "w " * rng.randint(0, 90), "xx", rng.choice(sources)) for n in range(3000)
    ]
    docs = make_documents(spark, rows)
    baseline_df = plan_standard_mixture(docs)
    check_plan(baseline_df, 2)
    assert_same_rows(
        baseline_df.select("doc_id", "size", "source_size", "target"),
        expected_sizes(rows),
    )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(plan_standard_mixture(docs.repartition(7)), baseline_df.collect())


def test_supports_weight_table_and_higher_copy_limit(spark):
    rows = [(n, "w " * (n % 40 + 1) ** 2, "xx", "abc"[n % 3]) for n in range(600)]
    weights = weights_from_table(
        make_df(spark, "source string, weight long", [("a", 49), ("b", 1)])
    )
    by_source = check_plan(
        plan_mixture(make_documents(spark, rows), weights, 1.5, 5), 5
    )
    sampling_ratios = {
        source: rows[0].target / rows[0].source_size
        for source, rows in by_source.items()
    }
    assert sampling_ratios == pytest.approx({"a": 4.41, "b": 0.09, "c": 0})


def test_plans_and_applies_mixture_for_edge_cases(odd):
    plan_df = plan_standard_mixture(odd)
    sizes_df = plan_df.select("doc_id", "size", "source_size", "target")
    assert_same_rows(sizes_df, expected_sizes(make_edge_case_rows()))
    plan_rows = [row for rows in check_plan(plan_df, 2).values() for row in rows]
    mixed_df = apply_mixture(odd, plan_df)
    assert mixed_df.columns == [*odd.columns, "copy_no"]
    expected = [
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_empty_input_returns_no_rows(empty):
    assert plan_standard_mixture(empty).collect() == []
