import random
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, raise_error, when

from reelstitch.llm import line_dedup
from reelstitch.llm.line_dedup import LineSimilarity, dedup_lines, fingerprint_lines
from reelstitch.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    reference_components,
    make_documents,
    replace_random_words,
    tokenize_alphanumeric,
    random_text,
)
from tests.support import assert_same_rows, make_df


def hash_words(words):
    return [xxhash.xxh64_intdigest(word.encode(), 42) % 2**20 for word in words]


def edit_distance(left, right):
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    match_masks = Counter()
    for pos, word in enumerate(right):
        match_masks[word] |= 1 << pos
    mask = (1 << len(right)) - 1
    v_pos, v_neg = mask, 0
    for word in left:
        matches = match_masks[word] | v_neg
        diag_zero = ((matches & v_pos) + v_pos ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(left) + v_pos.bit_count() - v_neg.bit_count()


def reference_line_dedup(rows, percent=80):
    """Return each row's ID, remaining text and removed line numbers, computed by brute force."""
    first_seen = {}
    for row in rows:
        for line_no, line in enumerate((row.text or "").split("\n")):
            first_seen.setdefault(tuple(tokenize_alphanumeric(line)), (row, line_no))
    lines = [line for line in first_seen if line]
    bags = [
        {(word, n) for word, k in Counter(line).items() for n in range(k)}
        for line in lines
    ]

    def are_similar(i, j):
        max_length = max(len(lines[i]), len(lines[j]))
        max_edits = max_length * (100 - percent) // 100
        min_edits = max_length - len(bags[i] & bags[j])
        return min_edits <= max_edits and edit_distance(lines[i], lines[j]) <= max_edits

    edges = [pair for pair in combinations(range(len(lines)), 2) if are_similar(*pair)]
    canonical = {
        line: first_seen[lines[i]]
        for line, i in zip(lines, reference_components(len(lines), edges))
    }
    results = []
    for row in rows:
        doc_lines = dict(enumerate((row.text or "").split("\n")))
        removed = [
            n
            for n in doc_lines
            if canonical.get(tuple(tokenize_alphanumeric(doc_lines[n])), (row, n))
            != (row, n)
        ]
        remaining = "\n".join(doc_lines[n] for n in doc_lines if n not in removed)
        results.append((row.doc_id, row.text and remaining, removed))
    return results


def select_result_columns(deduped_df):
    return deduped_df.select("doc_id", "text", "removed_lines")


def test_sample_matches_brute_force(spark, data_root, in_order):
    rows = in_order(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    assert_same_rows(
        select_result_columns(deduplicated_lines(spark, f"{data_root}/sf0.001")),
        reference_line_dedup(rows),
    )


def test_hot_bucket_of_variants_matches_brute_force(
    spark, in_order, wide_shuffles, monkeypatch
):
    monkeypatch.setattr(line_dedup, "CENSUS_STEP", 2)
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", 40)
    rng = random.Random(4)
    boilerplate = random_text(rng, 120)
    reordered = " ".join(reversed(boilerplate.split()))
    texts = [
        f"{random_text(rng, 9)}\n\n{replace_random_words(rng, boilerplate, rng.randint(1, 3))}\n--"
        for _ in range(300)
    ]
    texts += [
        boilerplate,
        reordered,
        "Accept all cookies!\r\nACCEPT   all, cookies\r\n",
    ]
    docs = make_documents(spark, enumerate(texts))
    expected = reference_line_dedup(in_order(docs))
    assert sum(removed == [2] for *_, removed in expected) > 150
    assert expected[-2:] == [
        (301, reordered, []),
        (302, "Accept all cookies!\r\n", [1]),
    ]
    assert_same_rows(select_result_columns(dedup_lines(docs)), expected)


def test_edge_cases_match_brute_force_and_preserve_columns(odd, in_order):
    deduped_df = dedup_lines(odd)
    assert deduped_df.columns == [*odd.columns, "n_lines", "removed_lines", "emptied"]
    assert_same_rows(
        select_result_columns(deduped_df), reference_line_dedup(in_order(odd))
    )
    rows = deduped_df.collect()
    assert all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )
    assert {row.doc_id for row in rows if row.emptied} == {5, 7, 2**63 - 1, None}
    assert {row.doc_id for row in rows if not row.n_lines} == {1, 2, None}


def test_empty_input_returns_no_rows(empty):
    assert dedup_lines(empty).collect() == []


def test_hashes_every_word_at_any_line_length(spark):
    texts = [random_text(random.Random(n), n) for n in (1, 2, 7, 300, 90_000)] + [
        "A𐐀b \U0001f600c É,ß"
    ]
    fingerprints = (
        fingerprint_lines(make_documents(spark, enumerate(texts)))
        .orderBy("doc_rank")
        .collect()
    )
    assert [row.words for row in fingerprints] == [
        hash_words(tokenize_alphanumeric(t)) for t in texts
    ]


def test_duplicate_rows_get_identical_word_hashes(spark):
    text = random_text(random.Random(0), 50)
    fingerprints_df = fingerprint_lines(make_documents(spark, [(1, text)] * 5000))
    assert [row.words for row in fingerprints_df.collect()] == [
        hash_words(text.split())
    ] * 5000


@pytest.mark.parametrize(
    ("percent", "settings"),
    [
        (80, {}),
        (80, {"CENSUS_STEP": 1, "CROWDED_BUCKET": 0, "SIFTED_GROUP": 20}),
        (70, {"CENSUS_STEP": 2, "CROWDED_BUCKET": 4, "WORDS_PER_SHARE": 20_000}),
    ],
)
def test_finds_all_pairs_at_edit_threshold(
    spark, in_order, monkeypatch, percent, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(line_dedup, name, value)
    # Synthetic lines, each with a variant that has the maximum allowed edits, or one more.
    rng, texts = random.Random(5), []
    for n_words in [*range(1, 32), 50, 111] * 3:
        for edit_ops in ("r", "i", "d", "rid"):
            for n_extra in (0, 1):
                line = random_text(rng, n_words)
                variant = line.split()
                for op in rng.choices(
                    edit_ops, k=n_words * (100 - percent) // 100 + n_extra
                ):
                    pos = rng.randrange(len(variant) + (op == "i"))
                    variant[pos : pos + (op != "i")] = [random_text(rng, 1)] * (
                        op != "d"
                    )
                texts += [line, " ".join(variant)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(4, 11))) for _ in range(150)]
    docs = make_documents(spark, enumerate(texts))
    expected = reference_line_dedup(in_order(docs), percent)
    assert sum(bool(removed) for *_, removed in expected) > 400
    assert_same_rows(
        select_result_columns(dedup_lines(docs, LineSimilarity(percent=percent))),
        expected,
    )


def test_similarity_is_exact_for_long_shifted_line(spark):
    line = "".join(map(chr, range(0x4E00, 0x4E00 + 5000)))
    pairs_df = make_df(
        spark, "a string, b string", [(line, line[offset:]) for offset in (1000, 1001)]
    )
    similar_df = pairs_df.filter(LineSimilarity().are_similar(col("a"), col("b")))
    assert [len(row.b) for row in similar_df.collect()] == [4000]


def spy_on_row_counts(monkeypatch, target, name, arg_index):
    """Patch a function and return a list that records one argument's row count on each call."""
    counts, original = [], getattr(target, name)

    def spy(*args):
        counts.append(args[arg_index].count())
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return counts


def test_common_phrase_does_not_trigger_prefix_grouping_of_long_lines(
    spark, in_order, monkeypatch
):
    monkeypatch.setattr(line_dedup, "CENSUS_STEP", 1)
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", 20)
    prefix_input_counts = spy_on_row_counts(
        monkeypatch, line_dedup, "_prefix_groups", 0
    )
    rng = random.Random(6)
    phrase = "as a matter of fact"
    texts = [
        f"{random_text(rng, 1 + n % 9)} {phrase} {random_text(rng, 20 + n % 17)}"
        for n in range(200)
    ]
    for text in texts[:150]:
        # Synthetic variants whose edits change as many segments outside the phrase as possible.
        variant = text.split()
        positions = [
            pos
            for pos in range(0, len(variant), 4)
            if variant[pos] not in phrase.split()
        ]
        for pos in positions[: len(variant) // 5]:
            variant[pos] = f"other{pos}"
        texts.append(" ".join(variant))
    docs = make_documents(spark, enumerate(texts))
    expected = reference_line_dedup(in_order(docs))
    assert sum(bool(removed) for *_, removed in expected) == 150
    assert_same_rows(select_result_columns(dedup_lines(docs)), expected)
    assert prefix_input_counts == [0]


def test_repetitive_lines_are_pruned_before_edit_distance_check(
    spark, in_order, monkeypatch
):
    linker_input_counts = spy_on_row_counts(monkeypatch, line_dedup, "Linker", 0)
    # Synthetic junk lines that share a third of their words, plus a near-duplicate of the first.
    texts = [f"{'the ' * 60}{f'left{n} ' * 60}{f'right{n} ' * 60}" for n in range(1200)]
    deduped_df = dedup_lines(
        make_documents(spark, enumerate([*texts, texts[0] + "the " * 45]))
    )
    assert [row.doc_id for row in deduped_df.filter("emptied").collect()] == [1200]
    assert linker_input_counts[0] < 100


def test_lines_that_share_only_a_phrase_are_not_paired(spark, monkeypatch):
    match_counts = spy_on_row_counts(monkeypatch, line_dedup, "_aligned_pairs", 0)
    # Synthetic lines whose shared prefix is too rare to form a hot bucket, plus a near-duplicate.
    rng = random.Random(11)
    texts = [f"as a matter {random_text(rng, 27)}" for _ in range(200)]
    deduped_df = dedup_lines(
        make_documents(
            spark, enumerate([*texts, replace_random_words(rng, texts[0], 6)])
        )
    )
    assert [row.doc_id for row in deduped_df.filter("emptied").collect()] == [200]
    assert match_counts[0] < 2 * len(texts)


@pytest.mark.parametrize(
    ("percent", "lengths"), [(80, range(5, 16)), (76, [9, 10]), (70, [7, 8])]
)
def test_allowed_edits_always_leave_enough_segment_matches(spark, percent, lengths):
    rng, rows, similarity = random.Random(12), [], LineSimilarity(percent)
    for n_words in lengths:
        possible_edits = product(reversed(range(n_words + 1)), "rdi")
        for edits in combinations_with_replacement(
            possible_edits, n_words * (100 - percent) // 100
        ):
            line = rng.sample(range(2**20), n_words)
            variant = list(line)
            for pos, op in edits:
                variant[pos : pos + (op != "i")] = [rng.randrange(2**20)] * (op != "d")
            if len(variant) <= n_words:
                rows += [
                    (len(rows), len(variant), variant),
                    (len(rows) + 1, n_words, line),
                ]
    nodes_df = make_df(spark, "node long, n_words int, words array<int>", rows)
    nodes_df = nodes_df.withColumns({"lacks_runs": lit(False), "family": col("node")})
    incomplete_nodes_df = nodes_df.limit(0).withColumn("n_lost", lit(0))
    (matches_df,) = line_dedup._count_aligned_segments(
        nodes_df, incomplete_nodes_df, make_df(spark, "bucket long", []), similarity
    )
    pairs = line_dedup._aligned_pairs(
        matches_df, incomplete_nodes_df, similarity
    ).collect()
    assert set(map(tuple, pairs)) == {(n + 1, n) for n in range(0, len(rows), 2)}


def test_near_duplicates_below_hot_bucket_threshold_avoid_all_pairs_join(
    spark, in_order, monkeypatch
):
    match_counts = spy_on_row_counts(monkeypatch, line_dedup, "_aligned_pairs", 0)
    # Synthetic variants of one line. The last is edited throughout, so it has no shared phrase.
    rng = random.Random(14)
    boilerplate = random_text(rng, 80)
    outlier = " ".join(
        word if n % 5 else "x" for n, word in enumerate(boilerplate.split())
    )
    texts = [
        boilerplate,
        *(replace_random_words(rng, boilerplate, 3) for _ in range(120)),
        outlier,
    ]
    docs = make_documents(spark, enumerate(texts))
    expected = reference_line_dedup(in_order(docs))
    assert sum(bool(removed) for *_, removed in expected) == len(texts) - 1
    assert_same_rows(select_result_columns(dedup_lines(docs)), expected)
    assert match_counts[0] < 2 * len(texts)


def test_hot_bucket_is_not_joined_on_every_word(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CENSUS_STEP", 1)
    monkeypatch.setattr(line_dedup, "CROWDED_BUCKET", 20)
    lookup_counts = spy_on_row_counts(monkeypatch, line_dedup, "lookup_join", 0)
    linker_input_counts = spy_on_row_counts(
        monkeypatch, line_dedup.Linker, "unsettled", 1
    )
    # Synthetic variants of a 100-word line, each grouped by its 21 rarest words.
    rng = random.Random(13)
    boilerplate = random_text(rng, 100)
    deduped_df = dedup_lines(
        make_documents(
            spark, [(n, replace_random_words(rng, boilerplate, 2)) for n in range(300)]
        )
    )
    assert [row.doc_id for row in deduped_df.filter("NOT emptied").collect()] == [0]
    assert max(lookup_counts) <= 21 * 300
    assert max(linker_input_counts) < 3 * 300


def test_long_near_duplicate_is_verified_in_short_chunks(spark, monkeypatch):
    levenshtein = F.levenshtein

    def guarded_levenshtein(left, right):
        length_error = raise_error("a long section was measured")
        return when(length(left) > 100, length_error).otherwise(
            levenshtein(left, right)
        )

    monkeypatch.setattr(F, "levenshtein", guarded_levenshtein)
    line = "".join(map(chr, range(0x10000, 0x10000 + 3000)))
    pairs_df = make_df(
        spark, "a string, b string", [(line, line[:700] + line[701:-40])]
    )
    assert (
        pairs_df.filter(LineSimilarity().are_similar(col("a"), col("b"))).count() == 1
    )


def test_unrelated_lines_are_pruned_before_candidate_generation(spark, monkeypatch):
    candidate_input_counts = spy_on_row_counts(
        monkeypatch, line_dedup, "_candidates", 0
    )
    # Synthetic unrelated lines, plus a near-duplicate of the first and an exact copy of the second.
    rng = random.Random(15)
    texts = [random_text(rng, 30 + n % 40) for n in range(400)]
    docs = make_documents(
        spark, enumerate([*texts, replace_random_words(rng, texts[0], 6), texts[1]])
    )
    assert {row.doc_id for row in dedup_lines(docs).filter("emptied").collect()} == {
        400,
        401,
    }
    assert candidate_input_counts[0] < 10


@pytest.mark.parametrize(
    ("percent", "lengths"), [(80, range(1, 15)), (50, range(1, 8))]
)
def test_allowed_edits_always_leave_enough_rare_bigrams(spark, percent, lengths):
    # Synthetic line pairs. No two pairs share a word, so a line can only match its own variant.
    rng = random.Random(16)
    lines = []
    word_ids = iter(range(1, 2**20))

    def add_pair(n_words, edits):
        line = [next(word_ids) for _ in range(n_words)]
        variant = list(line)
        for pos, op in edits:
            variant[pos : pos + (op != "i")] = [next(word_ids)] * (op != "d")
        lines.extend([line, variant])

    for n_words in lengths:
        possible_edits = product(reversed(range(n_words + 1)), "rdi")
        for edits in combinations_with_replacement(
            possible_edits, n_words * (100 - percent) // 100
        ):
            add_pair(n_words, edits)
    for n_words, op in product([*range(15, 90), 4094, 4095, 4096, 9000], "rdi"):
        positions = rng.sample(range(0, n_words, 2), n_words * (100 - percent) // 100)
        add_pair(n_words, [(pos, op) for pos in sorted(positions, reverse=True)])
    rows = [(n, rng.randrange(2**62), len(line), line) for n, line in enumerate(lines)]
    nodes_df = make_df(
        spark, "node long, digest_low long, n_words int, words array<int>", rows
    )
    candidates_df = line_dedup._filter_candidate_lines(
        line_dedup.checkpoint(nodes_df), LineSimilarity(percent)
    )
    assert candidates_df.count() == len(lines)


def test_removes_duplicates_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_IDS", 0)
    rows = (
        [(1, "a b c d e\nf g")] * 2
        + [(2, "a b c d x\nF, g")] * 3
        + [(3, "h\nh\nf g")] * 2
    )
    deduped_df = dedup_lines(make_documents(spark, rows)).select(
        "doc_id", "removed_lines", "emptied"
    )
    expected = [(1, [], False)] * 2 + [(2, [0, 1], True)] * 3 + [(3, [1, 2], False)] * 2
    assert_same_rows(deduped_df, expected)
