"""Corpus-wide exact and near-duplicate line removal, using only DataFrame functions.

Each line is normalised to lower-case alphanumeric words. Two lines are linked if their word-level
edit distance is within a threshold. Only the first occurrence in each connected component is kept.

Candidate generation is derived from the edit threshold and has no false negatives. It starts with
prefix filtering: an edit changes at most two of a line's bigrams, so similar lines share several of
their rarest ones (Xiao, Wang and Lin, 2008). Most lines do not share that many with the entire rest
of the corpus and are pruned at this stage.

The remaining lines are paired by shingles (word n-grams). A line's segments are its non-overlapping
shingles. An edit changes at most one segment and only slightly shifts the others, so an equi-join
of segments with the shingles of other lines finds every pair (Li, Deng, Wang and Feng, 2011). Hot
(very frequent) shingles are excluded from that join, and a line left with too few segments is
joined on all of its remaining shingles. The join can then miss a pair only if both lines consist
largely of hot shingles. Such lines are grouped by their rarest words, at least one of which similar
lines must share (Xiao et al., 2008).

Chance shingle matches between unrelated lines grow quadratically with corpus size, so the join also
compares each shingle's continuation, i.e. the words that follow it. A continuation with two edits
uses up edits that could otherwise have changed two segments, so every required segment match can
also be required to have a continuation with at most one edit (Qin and Xiao, 2018). Large sets of
near-duplicates are not compared pairwise either: a few edit distance checks per line cluster them
up front, and the join skips pairs within the same cluster.
"""

import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    explode,
    floor,
    get,
    greatest,
    hypot,
    least,
    length,
    levenshtein,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelstitch.llm.corpus import (
    DOC_KEY,
    MAX_BROADCAST_IDS,
    checkpoint,
    doc_key,
    pack_rows,
    normalize_words,
    text_or_empty,
)
from reelstitch.llm.linking import Linker, PairPredicate
from reelstitch.operators.graph import connected_components
from reelstitch.operators.joins import hint_hash_join_if_small, lookup_join
from reelstitch.session import session_settings
from reelstitch.workspace import release

# Size above which a shingle bucket is hot, estimated by sampling one in `CENSUS_STEP` shingles.
# This affects only the search strategy, not the results.
CROWDED_BUCKET = 512
CENSUS_STEP = 32

# Lines form a candidate cluster if this many share a phrase at the same offset from either end.
# Like the hot bucket threshold, this affects only the search strategy.
MIN_CLUSTER_SIZE = 6
PHRASE_WORDS = 5
PHRASES_PER_END = 3

# Maximum size of a group pruned in a single task. Larger groups are compared across several tasks.
SIFTED_GROUP = 2048

# Histogram size for identifying rare words. Any word ordering finds every link.
HISTOGRAM_BINS = 1 << 16

# Longer lines share more bigrams by chance, so they get a longer prefix and need a larger overlap.
WORDS_PER_EXTRA_BIGRAM = 14

# Shingles take more space than the corpus, so large inputs are joined in sequential splits.
WORDS_PER_SHARE = 25_000_000
MAX_SPLITS = 4

# Edit distance takes quadratic time, so lines are first compared in sections of these lengths.
WORDS_PER_SECTION = (32, 1024)

_LINE_POSITION_KEY = (*DOC_KEY, "line_no")
_LINE_DIGEST_KEY = ("digest_high", "digest_low")
_N_WORD_CODES = 1 << 20
_WORD_BIT_COLUMNS = tuple(f"bits_{part}" for part in range(4))
_WORD_BIN_COLUMNS = tuple(f"bin_{part}" for part in range(16))

# Bit width of each of the packed bigram position and line length fields.
_POSITION_BITS = 12
_MAX_POSITION = (1 << _POSITION_BITS) - 1

# Digests and word codes have high cardinality, so skip Parquet's attempt at dictionary encoding.
_PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}

# A continuation packs one digit per word, taken from the low bits of the word code.
_DIGIT_BITS = 5
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_CONTINUATION_BITS = 4 * _DIGIT_BITS


@dataclass(frozen=True)
class LineSimilarity:
    """Bounds and predicates for linking lines with at least `percent` edit similarity.

    Edit similarity is 1 - (word-level Levenshtein distance / word count of the longer line).
    """

    percent: int = 80

    @property
    def run_words(self) -> int:
        """The largest shingle size that gives a line more segments than allowed edits."""
        return max(99 // max(100 - self.percent, 1), 1)

    @property
    def keeps_a_bigram(self) -> bool:
        """Whether similar lines must share a bigram, counting line boundaries as words."""
        return self.percent >= 50

    @property
    def rare_share(self) -> float:
        """The approximate fraction of a line's bigrams in its `rare_bigrams` prefix."""
        return min((100 - self.percent) / 50 + 1 / WORDS_PER_EXTRA_BIGRAM, 1)

    def last_start(self, n_words: Column) -> Column:
        """Return the last shingle's start. It ends at the boundary, or past it for short lines."""
        return greatest(n_words + 2 - self.run_words, self._spoiled_runs(n_words))

    def whole_segments(self, n_words: Column) -> Column:
        """Return the minimum number of segments found in any similar line that is not longer."""
        n_segments = floor(self.last_start(n_words) / self.run_words) + 1
        return n_segments - self._allowed_edits(n_words)

    def whole_runs(self, n_words: Column) -> Column:
        """Return the minimum number of shingles shared with any similar line."""
        return self.last_start(n_words) + 1 - self._spoiled_runs(n_words)

    def whole_words(self, n_words: Column) -> Column:
        """Return the minimum number of words, including repeats, shared with any similar line."""
        return n_words - self._allowed_edits(n_words)

    def rare_bigrams(self, n_words: Column) -> Column:
        """Return the rare bigram prefix length: as many as edits can change, plus a margin."""
        return self._allowed_edits(2 * n_words.cast("long")) + _extra_bigram_count(
            n_words
        )

    def shared_bigrams(self, n_words: Column) -> Column:
        """Return the minimum overlap of a line's `rare_bigrams` prefix with any similar line's."""
        n_intact = n_words + 1 - self._allowed_edits(2 * n_words.cast("long"))
        return least(n_intact, _extra_bigram_count(self.whole_words(n_words)))

    def can_align(self, segment_alias: str, shingle_alias: str) -> Column:
        """Build the position filter on ``start`` and ``n_words`` for a segment-shingle join."""
        start = col(f"{segment_alias}.start")
        n_words = col(f"{segment_alias}.n_words")
        shift = col(f"{shingle_alias}.start") - start
        length_diff = col(f"{shingle_alias}.n_words") - n_words
        return self.can_shift(shift, length_diff, n_words)

    def can_shift(self, shift: Column, length_diff: Column, n_words: Column) -> Column:
        """Check whether a match offset by `shift` fits the edit budget, given `length_diff`.

        Each word of length difference before or after the match costs one edit. `n_words` is the
        length of the longer line.
        """
        return F.abs(shift) + F.abs(length_diff - shift) <= self._allowed_edits(n_words)

    def sequel(self, words: Column, n_words: Column, start: Column) -> Column:
        """Pack the words after a shingle into a continuation, wrapping past the line boundary."""
        next_start = least(start + (self.run_words - 1), n_words)

        def pack_digit(offset: int, shift: int) -> Column:
            word = coalesce(get(words, (next_start + offset) % (n_words + 1)), lit(0))
            return shiftleft(word.bitwiseAND(_DIGIT_MASK), shift)

        return _bitwise_or(
            pack_digit(n, shift) for n, shift in enumerate(self._digit_shifts)
        )

    def can_continue(self, left: Column, right: Column, n_words: Column) -> Column:
        """Check whether the continuations in the low bits of two keys are compatible.

        `n_words` is the length of the longer line.
        """

        def to_bitset(continuation: Column) -> Column:
            digits = (
                shiftright(continuation, n).bitwiseAND(_DIGIT_MASK)
                for n in self._digit_shifts
            )
            return _bitwise_or(_bit_mask(digit.cast("int")) for digit in digits)

        # If shingles extend past the boundary, continuations overlap and one edit may affect two.
        has_overlap = self.last_start(n_words) + self.run_words > n_words + 2
        max_edits = self._allowed_edits(n_words)
        tolerance = when(has_overlap, max_edits).otherwise(least(max_edits, lit(1)))
        return (
            bit_count(to_bitset(left).bitwiseAND(bitwise_not(to_bitset(right))))
            <= tolerance
        )

    def rare_words(self, n_words: Column) -> Column:
        """Return the prefix length, including repeats, that ensures similar lines share a word."""
        return self._allowed_edits(n_words) + 1

    def can_be_similar(self, left: Column, right: Column) -> Column:
        """Prefilter a pair of lines on their features from `_compute_line_features`.

        Each bit set in only one bitset implies an edited word, as does each surplus word in a bin.
        Bitsets separate lines with many distinct words; bins separate lines that repeat a few.
        """
        min_overlap = greatest(left["n_whole"], right["n_whole"])

        def passes_bitset_filter(own: Column, other: Column) -> Column:
            unmatched_bits = (
                own[name].bitwiseAND(bitwise_not(other[name]))
                for name in _WORD_BIT_COLUMNS
            )
            return own["n_words"] - sum(map(bit_count, unmatched_bits)) >= min_overlap

        bin_overlap = sum(least(left[name], right[name]) for name in _WORD_BIN_COLUMNS)
        return (
            passes_bitset_filter(left, right)
            & passes_bitset_filter(right, left)
            & (bin_overlap >= min_overlap)
        )

    def are_similar(self, left: Column, right: Column) -> Column:
        """Check the edit distance threshold for two lines encoded as one character per word."""
        max_length = greatest(length(left), length(right))
        max_edits = self._allowed_edits(max_length)

        def matches_by_section(n_words: int) -> Column:
            def edit_distance(own: Column, other: Column) -> Column:
                return levenshtein(*(coalesce(part, lit("")) for part in (own, other)))

            pattern = lit(f"(?s).{{1,{n_words}}}")
            sections = (regexp_extract_all(line, pattern, 0) for line in (left, right))
            distances = zip_with(*sections, edit_distance)
            return aggregate(distances, lit(0), lambda acc, x: acc + x) <= max_edits

        is_similar = call_function("levenshtein", left, right, max_edits) >= 0
        for n_words in reversed(WORDS_PER_SECTION):
            is_similar = matches_by_section(n_words) | (
                (max_length > n_words) & is_similar
            )
        return is_similar

    @property
    def _digit_shifts(self) -> range:
        return range(0, _CONTINUATION_BITS, _DIGIT_BITS)[: self.run_words]

    def _spoiled_runs(self, n_words: Column) -> Column:
        return self._allowed_edits(n_words.cast("long") * self.run_words)

    def _allowed_edits(self, n_words: Column) -> Column:
        return (n_words.cast("long") * (100 - self.percent) / 100).cast("int")


def _extra_bigram_count(n_words: Column) -> Column:
    return (n_words / WORDS_PER_EXTRA_BIGRAM).cast("int") + 2


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _bitwise_or(bits: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word code as one of the 2**20 supplementary Unicode code points."""
    code_points = transform(words, lambda word: lpad(F.hex(0x10000 + word), 8, "0"))
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _compute_line_features(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute features (``traits``) per ``node``: each word sets a bit and increments a bin."""
    word, n_words = col("word"), col("n_words")
    bit = _bit_mask(word % 64)
    bitset_index = shiftright(word, 6) % len(_WORD_BIT_COLUMNS)
    bin_index = shiftright(word, 8) % len(_WORD_BIN_COLUMNS)
    bitsets = (
        bit_or(when(bitset_index == n, bit).otherwise(0))
        for n in range(len(_WORD_BIT_COLUMNS))
    )
    bins = (count_if(bin_index == n) for n in range(len(_WORD_BIN_COLUMNS)))
    fields = (
        field.alias(name)
        for field, name in zip((*bitsets, *bins), _WORD_BIT_COLUMNS + _WORD_BIN_COLUMNS)
    )
    features = struct(
        n_words, similarity.whole_words(n_words).alias("n_whole"), *fields
    )
    words = nodes.select("node", n_words, explode("words").alias("word"))
    return words.groupBy("node", n_words).agg(features.alias("traits")).drop("n_words")


def fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the position, 128-bit digest and 20-bit ``words`` codes of each line with words."""
    keyed = docs.select(*doc_key(), text_or_empty().alias("text"))
    lines = keyed.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    # Drop empty tokens after hashing, since inputs to higher-order functions run without codegen.
    hashes = transform(
        split(normalize_words(col("line")), " "), lambda token: xxhash64(token)
    )
    words = array_remove(hashes, xxhash64(lit("")))
    # The explode blocks filter pushdown, which would make Spark tokenise each line twice.
    hashed = lines.select(*_LINE_POSITION_KEY, explode(array(words)).alias("words"))
    return hashed.filter(F.size("words") > 0).select(
        *_LINE_POSITION_KEY,
        *(xxhash64(lit(name), "words").alias(name) for name in _LINE_DIGEST_KEY),
        transform("words", lambda word: word.bitwiseAND(0xFFFFF).cast("int")).alias(
            "words"
        ),
    )


def _extract_shingles(
    nodes: DataFrame, similarity: LineSimilarity, step: int = 1, first: Column | int = 0
) -> DataFrame:
    """Extract a shingle at every `step`-th ``start``, counting line boundaries as words.

    Equal shingles share a ``bucket`` hash and a split key, ``lot``, which is cheaper to compute.
    """
    first = lit(first)
    last = similarity.last_start(col("n_words"))
    starts = explode(when(first <= last, sequence(first, last, lit(step))))
    words = [get("words", col("start") + (n - 1)) for n in range(similarity.run_words)]
    # Shingles of one repeated word share a bucket, so it turns hot before they blow up the join.
    is_repeated_word = reduce(
        operator.and_, (word == words[0] for word in reversed(words))
    )
    bucket = when(is_repeated_word, 0).otherwise(xxhash64(*words))
    split_key = sum(coalesce(word, lit(0)) for word in words[:2])
    continuation = similarity.sequel(col("words"), col("n_words"), col("start"))
    exploded = nodes.withColumn("start", starts)
    return exploded.withColumns(
        {"bucket": bucket, "lot": split_key, "sequel": continuation}
    ).drop("words")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast checkpointed ids if small enough, to avoid shuffling the large side of a join."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _cluster_by_phrase(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the checkpointed ``component`` of each ``node`` linked to one of its phrase pivots."""
    offsets = range(0, PHRASES_PER_END * PHRASE_WORDS, PHRASE_WORDS)

    def hash_phrase(offset: int, start: int) -> Column:
        hashed = xxhash64(lit(start), F.slice("words", start, PHRASE_WORDS))
        return when(col("n_words") >= offset + PHRASE_WORDS, hashed)

    phrases = [
        hash_phrase(n, start) for n in offsets for start in (n + 1, -n - PHRASE_WORDS)
    ]
    node_phrases = nodes.select(
        "node", explode(array(*phrases)).alias("phrase")
    ).dropna()
    pivot = min_by("node", xxhash64("node", "phrase")).alias("neighbour")
    phrase_counts = node_phrases.groupBy("phrase").agg(pivot, count("*").alias("count"))
    pivots = checkpoint(
        phrase_counts.filter(col("count") >= MIN_CLUSTER_SIZE).drop("count")
    )
    pivot_pairs = node_phrases.join(_broadcast_if_small(pivots), "phrase").select(
        "node", "neighbour"
    )
    candidate_pairs = checkpoint(
        pivot_pairs.filter(col("node") != col("neighbour")).distinct(), pivots
    )
    candidate_ids = candidate_pairs.select(
        explode(array("node", "neighbour")).alias("node")
    ).distinct()
    candidates = checkpoint(nodes.join(_broadcast_if_small(candidate_ids), "node"))

    def filter_pairs(
        pairs: DataFrame, values: DataFrame, predicate: PairPredicate
    ) -> DataFrame:
        own = values.toDF("node", "own")
        other = values.toDF("neighbour", "other")
        joined = pairs.join(own, "node").join(other, "neighbour")
        return joined.filter(predicate(col("own"), col("other"))).select(
            "node", "neighbour"
        )

    prefiltered = filter_pairs(
        candidate_pairs,
        _compute_line_features(candidates, similarity),
        similarity.can_be_similar,
    )
    content = _encode_words_as_chars(col("words")).alias("content")
    contents = checkpoint(candidates.select("node", content))
    edges = checkpoint(filter_pairs(prefiltered, contents, similarity.are_similar))
    release(candidate_pairs, candidates, contents)
    clusters = connected_components(edges)
    release(edges)
    return clusters


def _find_hot_buckets(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    sample = _extract_shingles(
        nodes, similarity, CENSUS_STEP, pmod("digest_low", CENSUS_STEP).cast("int")
    )
    bucket_counts = sample.groupBy("bucket").count()
    return bucket_counts.filter(col("count") * CENSUS_STEP > CROWDED_BUCKET).select(
        "bucket"
    )


def _find_hot_bucket_lines(
    nodes: DataFrame, hot_buckets: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return lines with shingles in hot buckets, and how many of those are segments (``n_lost``).

    ``lacks_segments`` and ``lacks_runs`` flag lines that may share only hot segments or only hot
    shingles, respectively, with a similar line.
    """
    n_words = col("n_words")
    n_hot_segments = count_if(col("start") % similarity.run_words == 0)
    hot_shingles = _extract_shingles(nodes, similarity).join(
        hot_buckets, "bucket", "left_semi"
    )
    hot_lines = hot_shingles.groupBy("node", n_words).agg(
        n_hot_segments.alias("n_lost"),
        (n_hot_segments >= similarity.whole_segments(n_words)).alias("lacks_segments"),
        (count("*") >= similarity.whole_runs(n_words)).alias("lacks_runs"),
    )
    return hot_lines.drop("n_words")


def _count_aligned_segments(
    nodes: DataFrame,
    fallback_lines: DataFrame,
    hot_buckets: DataFrame,
    similarity: LineSimilarity,
) -> list[DataFrame]:
    """Count aligned segments per (``longer``, ``shorter``) pair, with one checkpoint per split.

    Hot buckets are excluded. For `fallback_lines`, every shingle is indexed as a segment. A line
    also flagged ``lacks_runs`` relies on the shorter line's intact shingles, ignoring
    continuations. Pairs in which both lines have ``lacks_runs`` or belong to the same cluster
    (``family``) are skipped, since they are grouped separately.
    """
    n_words, n_lines = nodes.agg(zeroifnull(F.sum("n_words")), count("*")).first()
    (n_fallback_words,) = fallback_lines.agg(zeroifnull(F.sum("n_words"))).first()
    n_segments = n_words // similarity.run_words + n_lines + n_fallback_words
    n_splits = min(
        max(math.ceil((n_words + n_segments) / WORDS_PER_SHARE), 1), MAX_SPLITS
    )
    extra_segments = _extract_shingles(fallback_lines, similarity).filter(
        col("start") % similarity.run_words != 0
    )
    segments = (
        _extract_shingles(nodes, similarity, similarity.run_words),
        extra_segments,
    )
    longer = col("segment.node")
    shorter = col("run.node")
    length_diff = col("segment.n_words") - col("run.n_words")
    is_ordered = (length_diff > 0) | ((length_diff == 0) & (longer > shorter))
    keys = col("segment.key"), col("run.key")
    same_bucket = operator.eq(*(shiftright(key, _CONTINUATION_BITS) for key in keys))
    continuation_matches = similarity.can_continue(*keys, col("segment.n_words"))
    is_candidate = when(col("segment.lacks_runs"), ~col("run.lacks_runs")).otherwise(
        continuation_matches
    )
    is_candidate &= coalesce(col("segment.family") != col("run.family"), lit(True))

    def select_split(shingles: DataFrame, split_id: int) -> DataFrame:
        # Pack bucket and continuation into one long, since these rows determine peak disk usage.
        key = shiftleft("bucket", _CONTINUATION_BITS).bitwiseOR(col("sequel"))
        rare = shingles.filter(col("lot") % n_splits == split_id).join(
            hot_buckets, "bucket", "left_anti"
        )
        return rare.select(
            key.alias("key"), "node", "n_words", "start", "lacks_runs", "family"
        )

    def count_matches(split_id: int) -> DataFrame:
        index = reduce(
            DataFrame.union, (select_split(part, split_id) for part in segments)
        )
        index = hint_hash_join_if_small(index, n_segments // n_splits).alias("segment")
        matches = (
            select_split(_extract_shingles(nodes, similarity), split_id)
            .alias("run")
            .join(index, same_bucket)
        )
        aligned = matches.filter(
            is_ordered & similarity.can_align("segment", "run") & is_candidate
        )
        pairs = aligned.select(
            longer.alias("longer"), shorter.alias("shorter"), "segment.n_words"
        )
        return pairs.groupBy(*pairs.columns).count()

    return [checkpoint(count_matches(split_id)) for split_id in range(n_splits)]


def _aligned_pairs(
    match_counts: DataFrame, hot_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the (``longer``, ``shorter``) pairs with enough aligned segments to be similar."""
    totals = match_counts.groupBy("longer", "shorter", "n_words").agg(
        F.sum("count").alias("n_met")
    )
    joined = totals.join(
        hot_lines.select(col("node").alias("longer"), "n_lost"), "longer", "left"
    )
    min_matches = similarity.whole_segments(col("n_words")) - zeroifnull("n_lost")
    return joined.filter(col("n_met") >= min_matches).select("longer", "shorter")


def _group_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Group the nodes of checkpointed pairs by the smallest id among them and their neighbours.

    Each pair that spans two groups gets a group of its own. A set of near-duplicates thus becomes
    a single group, which avoids an all-pairs comparison.
    """
    endpoints = array("longer", "shorter")
    hub_candidates = pairs.select(
        explode(endpoints).alias("node"), array_min(endpoints).alias("hub")
    )
    hubs = hub_candidates.groupBy("node").agg(F.min("hub").alias("hub"))
    cross_hub_pairs = (
        pairs.join(hubs.toDF("longer", "own"), "longer")
        .join(hubs.toDF("shorter", "other"), "shorter")
        .filter(col("own") != col("other"))
    )
    pair_groups = cross_hub_pairs.select(
        xxhash64(endpoints).alias("group"), explode(endpoints).alias("node")
    )
    return pair_groups.union(hubs.select(xxhash64("hub"), "node"))


def _build_word_histogram(nodes: DataFrame) -> Column:
    """Return an array with the word count of each of the `HISTOGRAM_BINS` bins."""
    words = nodes.select(explode("words").alias("word"))
    counts = dict(words.groupBy(col("word") % HISTOGRAM_BINS).count().collect())
    counts_csv = ",".join(
        str(counts.get(bin_index, 0)) for bin_index in range(HISTOGRAM_BINS)
    )
    return split(lit(counts_csv), ",").cast("array<long>")


def _prefix_groups(nodes: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Group lines by their rarest words, so boilerplate groups only lines with little other text.

    Words are sorted within each row, and only the rarest are shuffled. The result is checkpointed,
    with each group's size as ``count``.
    """
    histogram = _build_word_histogram(nodes)

    def frequency_sort_key(word: Column) -> Column:
        return get(histogram, word % HISTOGRAM_BINS) * _N_WORD_CODES + word

    sorted_words = sort_array(transform("words", frequency_sort_key))
    prefix = array_distinct(
        F.slice(sorted_words, 1, similarity.rare_words(col("n_words")))
    )
    prefix_words = checkpoint(nodes.select("node", explode(prefix).alias("word")))
    shared_words = prefix_words.groupBy("word").count().filter(col("count") > 1)
    members = lookup_join(
        prefix_words, shared_words, ["word"], "inner"
    ).withColumnRenamed("word", "group")
    return checkpoint(
        members.join(_compute_line_features(nodes, similarity), "node"), prefix_words
    )


def _prune_prefix_groups(members: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Drop members of checkpointed `_prefix_groups` that cannot be similar to any other member.

    Pruning processes each group in a single task, so large groups pass through unchanged.
    """
    is_large_group = col("count") > SIFTED_GROUP
    is_neighbour = (
        (col("own.group") == col("other.group"))
        & (col("own.node") != col("other.node"))
        & similarity.can_be_similar(col("own.traits"), col("other.traits"))
    )
    small_groups = members.filter(~is_large_group)
    pruned_groups = small_groups.alias("own").join(
        small_groups.alias("other"), is_neighbour, "left_semi"
    )
    return pruned_groups.union(members.filter(is_large_group)).select(
        "group", "node", "count"
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge heavily overlapping groups in the checkpointed output of `_prune_prefix_groups`.

    A set of near-duplicates has one group per prefix word and would be compared in each. A group is
    merged into the largest group of a majority of its members, unless that adds more pairs.
    """
    size = col("count")
    target_size = col("host.count")
    n_shared = col("n_both")
    largest_group = F.max(struct(size, "group")).over(Window.partitionBy("node"))
    by_target = members.withColumn("host", largest_group).groupBy("group", size, "host")
    reduces_pairs = target_size + size - n_shared <= hypot(target_size, size)
    merges = by_target.agg(count("*").alias("n_both")).filter(
        (2 * n_shared > size) & reduces_pairs
    )
    merge_targets = merges.select("group", col("host.group").alias("host"))
    joined = members.join(merge_targets, "group", "left")
    return joined.select(coalesce("host", "group").alias("group"), "node").distinct()


def _extract_bigrams(lines: DataFrame, starts: Column) -> DataFrame:
    """Extract the words ``before`` and ``after`` each ``start``, along with their ``bucket``.

    Line boundaries are encoded as word 0.
    """
    before, after = (coalesce(get("words", col("start") - n), lit(0)) for n in (1, 0))
    exploded = lines.withColumn("start", explode(starts))
    bigrams = exploded.withColumns({"before": before, "after": after}).drop("words")
    return bigrams.withColumn(
        "bucket", col("before").cast("long") * _N_WORD_CODES + col("after")
    )


def _estimate_log_frequencies(sample: DataFrame) -> Column:
    """Return an array of scaled log counts of the sampled bigrams, binned by their second word."""
    counts = dict(sample.groupBy(col("bucket") % HISTOGRAM_BINS).sum("count").collect())
    log_counts = (
        round(1000 * math.log1p(counts.get(bin_index, 0)))
        for bin_index in range(HISTOGRAM_BINS)
    )
    return split(lit(",".join(map(str, log_counts))), ",").cast("array<int>")


def _select_rare_bigrams(
    lines: DataFrame, log_frequencies: Column, similarity: LineSimilarity
) -> DataFrame:
    """Select each line's rarest bigrams by the summed log frequency of their words, with ties."""

    def get_weight(word: Column) -> Column:
        return get(log_frequencies, word.bitwiseAND(HISTOGRAM_BINS - 1))

    def add_weights(before: Column, after: Column) -> Column:
        # Arrays with non-nullable elements sort several times faster.
        return coalesce(before + after, lit(0))

    n_words = col("n_words")
    boundary_weight = array(get_weight(lit(0)))
    weighted = lines.withColumn("weights", transform("words", get_weight))
    bigram_weights = zip_with(
        concat(boundary_weight, "weights"),
        concat("weights", boundary_weight),
        add_weights,
    )
    cutoff = get(
        sort_array(bigram_weights), least(similarity.rare_bigrams(n_words) - 1, n_words)
    )
    # Make the cutoff non-nullable, or Spark would evaluate it again just for the null check.
    with_cutoff = weighted.select(
        "node", n_words, "words", coalesce(cutoff, lit(0)).alias("limit")
    )
    bigrams = _extract_bigrams(with_cutoff, sequence(lit(0), n_words))
    return bigrams.filter(
        add_weights(get_weight(col("before")), get_weight(col("after"))) <= col("limit")
    )


def _find_shared_bigrams(
    rare: DataFrame, hot_buckets: DataFrame, n_rare: int, similarity: LineSimilarity
) -> DataFrame:
    """Return ``node`` and ``n_words`` for each rare bigram shared at a compatible position.

    Uses a semi join, since a match in one other line is enough. Bigrams that are hot or start at or
    beyond `_MAX_POSITION` always count as shared. For lines at least that long, ``n_words`` is
    capped at `_MAX_POSITION` and every position is treated as compatible.
    """
    is_hot = col("count").isNotNull()
    bucket = when(is_hot, xxhash64("node", "start")).otherwise(col("bucket"))
    start = when(is_hot, _MAX_POSITION).otherwise(least("start", lit(_MAX_POSITION)))
    n_words = least("n_words", lit(_MAX_POSITION))
    # Pack all three into one long, since these rows determine peak disk usage.
    key_parts = (
        shiftleft(bucket, 2 * _POSITION_BITS),
        shiftleft(n_words, _POSITION_BITS),
        start,
    )
    keyed = rare.join(hot_buckets, "bucket", "left").select(
        _bitwise_or(key_parts).alias("key"), "node"
    )

    def unpack_key(key: Column) -> tuple[Column, Column]:
        return key.bitwiseAND(_MAX_POSITION), shiftright(
            key, _POSITION_BITS
        ).bitwiseAND(_MAX_POSITION)

    keys = col("own.key"), col("other.key")
    (start, n_words), (other_start, other_n_words) = map(unpack_key, keys)
    max_length = greatest(n_words, other_n_words)
    is_aligned = similarity.can_shift(
        other_start - start, other_n_words - n_words, max_length
    )
    same_bucket = operator.eq(*(shiftright(key, 2 * _POSITION_BITS) for key in keys))
    is_shared = (col("own.node") != col("other.node")) & (
        is_aligned | (max_length == _MAX_POSITION)
    )
    others = hint_hash_join_if_small(keyed, n_rare).alias("other")
    shared = keyed.alias("own").join(
        others, same_bucket & ((start == _MAX_POSITION) | is_shared), "left_semi"
    )
    return shared.select("node", n_words.alias("n_words"))


def _filter_candidate_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Checkpoint and return the lines that share enough rare bigrams to have a near-duplicate."""
    if not similarity.keeps_a_bigram:
        return checkpoint(lines)
    n_words = col("n_words")
    first = pmod("digest_low", CENSUS_STEP).cast("int")
    starts = when(first <= n_words, sequence(first, n_words, lit(CENSUS_STEP)))
    sample = checkpoint(_extract_bigrams(lines, starts).groupBy("bucket").count())
    hot_buckets = checkpoint(sample.filter(col("count") * CENSUS_STEP > CROWDED_BUCKET))
    (n_sampled,) = sample.agg(zeroifnull(F.sum("count"))).first()
    n_rare = math.ceil(n_sampled * CENSUS_STEP * similarity.rare_share)
    rare = _select_rare_bigrams(lines, _estimate_log_frequencies(sample), similarity)
    shared = _find_shared_bigrams(
        rare, _broadcast_if_small(hot_buckets), n_rare, similarity
    )
    shared_counts = shared.groupBy("node", n_words).count()
    candidates = shared_counts.filter(
        col("count") >= similarity.shared_bigrams(n_words)
    )
    ids = checkpoint(candidates.select("node"), sample, hot_buckets)
    return checkpoint(lines.join(_broadcast_if_small(ids), "node"), ids)


def _candidates(
    nodes: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Build candidate groups (``group``, ``node``) such that any two similar lines share a group.

    Releases the `nodes` checkpoint. The second return value replaces it and has extra columns.
    """
    hot_buckets = checkpoint(_find_hot_buckets(nodes, similarity))
    hinted_buckets = _broadcast_if_small(hot_buckets)
    hot_lines = checkpoint(_find_hot_bucket_lines(nodes, hinted_buckets, similarity))
    fallback_flags = _broadcast_if_small(
        hot_lines.filter("lacks_segments OR lacks_runs").drop("n_lost")
    )
    clusters = _cluster_by_phrase(nodes, similarity)
    cluster_labels = _broadcast_if_small(
        clusters.select("node", col("component").alias("family"))
    )
    lines = nodes.join(cluster_labels, "node", "left").join(
        fallback_flags, "node", "left"
    )
    annotated = checkpoint(lines.fillna(False, "lacks_runs"), nodes)
    fallback_lines = checkpoint(annotated.filter("lacks_segments OR lacks_runs"))
    splits = _count_aligned_segments(
        annotated, fallback_lines.filter("lacks_segments"), hinted_buckets, similarity
    )
    aligned = _aligned_pairs(reduce(DataFrame.union, splits), hot_lines, similarity)
    pairs = checkpoint(aligned, *splits, hot_lines, hot_buckets)
    prefix_groups = _prefix_groups(fallback_lines.filter("lacks_runs"), similarity)
    pruned_groups = checkpoint(
        _prune_prefix_groups(prefix_groups, similarity), prefix_groups, fallback_lines
    )
    cluster_groups = clusters.select(xxhash64(lit("family"), "component"), "node")
    groups = (
        _group_candidate_pairs(pairs)
        .union(_merge_overlapping_groups(pruned_groups))
        .union(cluster_groups)
    )
    return checkpoint(groups, pairs, pruned_groups, clusters), annotated


def _find_exact_duplicate_lines(fingerprints: DataFrame) -> DataFrame:
    """Return the checkpointed ``node`` and position of all but the first occurrence of each line.

    ``line_no`` is null where a duplicate input row repeats the first occurrence itself.
    """
    first = F.min(struct(struct(*_LINE_POSITION_KEY).alias("place"), "node")).alias(
        "first"
    )
    digest_counts = fingerprints.groupBy(*_LINE_DIGEST_KEY).agg(
        first, count("*").alias("count")
    )
    duplicate_digests = checkpoint(digest_counts.filter(col("count") > 1).drop("count"))
    line_no = when(
        struct(*_LINE_POSITION_KEY) != col("first.place"), col("line_no")
    ).alias("line_no")
    occurrences = lookup_join(
        fingerprints, duplicate_digests, _LINE_DIGEST_KEY, "inner"
    )
    duplicates = occurrences.filter(col("node") != col("first.node"))
    return checkpoint(duplicates.select("node", *DOC_KEY, line_no), duplicate_digests)


def _find_lines_to_remove(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``removed`` line numbers and ``emptied`` flag for each affected document."""
    position = struct(*_LINE_POSITION_KEY)
    words = col("words")
    node_columns = {"n_words": F.size(words), "node": monotonically_increasing_id()}
    fingerprints = checkpoint(fingerprint_lines(docs).withColumns(node_columns))
    line_counts = checkpoint(fingerprints.groupBy(*DOC_KEY).count())
    exact_duplicates = _find_exact_duplicate_lines(fingerprints)
    distinct_lines = fingerprints.join(
        _broadcast_if_small(exact_duplicates.select("node")), "node", "left_anti"
    )
    if exact_duplicates.count() > MAX_BROADCAST_IDS:
        # This join shuffles the word arrays, so checkpoint it to avoid recomputing it on each read.
        distinct_lines = checkpoint(distinct_lines, fingerprints)
    nodes = _filter_candidate_lines(distinct_lines, similarity)
    release(fingerprints, distinct_lines)
    groups, nodes = _candidates(nodes, similarity)
    candidate_ids = checkpoint(groups.select("node").distinct())
    candidate_lines = nodes.join(_broadcast_if_small(candidate_ids), "node")
    encoded = checkpoint(
        candidate_lines.withColumn("content", _encode_words_as_chars(words)),
        candidate_ids,
        nodes,
    )
    candidates = checkpoint(
        groups.join(_compute_line_features(encoded, similarity), "node"), groups
    )
    linker = Linker(encoded.select("node", "content"), similarity.are_similar)
    # A single pivot resolves most groups.
    unresolved = checkpoint(linker.unsettled(candidates), candidates)
    linker.settle(
        linker.compare(unresolved, similarity.can_be_similar), similarity.can_be_similar
    )
    release(unresolved)

    members = linker.labelled(encoded)
    first_positions = members.groupBy("component").agg(F.min(position).alias("leader"))
    near_duplicates = lookup_join(
        members, first_positions, ["component"], "inner"
    ).filter(position != col("leader"))
    duplicates_by_doc = (
        near_duplicates.select(*exact_duplicates.columns)
        .union(exact_duplicates)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_set("line_no")).alias("removed"),
            count("*").alias("n_later"),
        )
        .filter(F.size("removed") > 0)
    )
    removals = duplicates_by_doc.join(line_counts, list(DOC_KEY)).select(
        *DOC_KEY, "removed", (col("n_later") == col("count")).alias("emptied")
    )
    result = checkpoint(removals, line_counts, exact_duplicates, encoded)
    linker.close()
    return result


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove exact and near-duplicate lines from ``text``, keeping each group's first occurrence.

    Adds ``n_lines`` (before removal), ``removed_lines`` (zero-based) and ``emptied`` (the text had
    words and all were removed). Lines are split on line feeds and may have any length. Occurrences
    are ordered by document, then by line, with null ids last. Lines without letters or digits are
    always kept; null and empty texts have no lines and are unchanged. Duplicate rows count as one
    document and get identical results. All rows and other columns are preserved, and an empty
    input returns an empty result.
    """
    text = col("row.text").cast("string")
    with session_settings(docs.sparkSession, _PLAIN_PARQUET_OPTIONS):
        with_removals = lookup_join(
            pack_rows(docs), _find_lines_to_remove(docs, similarity), DOC_KEY
        )
    with_lines = with_removals.withColumn("lines", split(text, "\n"))
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    output_columns = {
        "text": when(col("removed").isNull(), text).otherwise(deduped_text),
        "n_lines": when(text != "", F.size("lines")).otherwise(0).cast("long"),
        "removed_lines": coalesce("removed", array().cast("array<int>")),
        "emptied": coalesce("emptied", lit(False)),
    }
    row = col("row")
    for name, value in output_columns.items():
        row = row.withField(name, col(name))
    return (
        with_lines.withColumns(output_columns).select(row.alias("row")).select("row.*")
    )
