"""Document scoring with a language model trained on the corpus.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to
each text. See `maxent` for the model. It is trained by iterative parameter mixing (McDonald, Hall
and Mann, 2010): every partition takes gradient steps from the same weights, and Spark averages the
updates. The vocabulary stays in a DataFrame, so it can be any size. Tasks receive only the most
frequent tokens and the weights, both of fixed size, and a histogram of token counts. Rare tokens
are looked up with a join.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from reelstitch.llm.arrays import Words, iter_blocks, lengths_to_offsets
from reelstitch.llm.corpus import checkpoint, text_bytes
from reelstitch.llm.maxent import (
    N_SLOTS,
    SLOTS_PER_CLASS,
    MaxEnt,
    TokenTree,
    aligned_copy,
    hash_features,
    assign_slots,
)
from reelstitch.operators.joins import hint_hash_join_if_small
from reelstitch.operators.ordering import SLICE, OrderedGroups, sum_preceding
from reelstitch.workspace import release

# Uppercase, so it cannot collide with a token from lowercased text.
END_TOKEN = b"END"

# Additive smoothing applied to every token count, including the unknown token's.
SMOOTHING = 0.5

MAX_COMMON_TOKENS = 1 << 18
WEIGHT_ROWS = 1 << 17

# A training task emits roughly a full weight matrix regardless of its input size, so small
# partitions are coalesced to about this many tokens each.
TOKENS_PER_TRAINING_TASK = 1 << 19

# Repeated (context, token) pairs within a block of this size are scored only once.
_SCORING_BLOCK_BYTES = 1 << 20

_BUCKETS_PER_COMMON_TOKEN = 8
_ROWS_PER_MESSAGE = 128
_SHORT_ROWS_PER_ENTRY = 4
_TOKENS_PER_COUNT_BATCH = 1 << 21
_SCORE_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, count_term double, context_term double"
)


def _tokenize(texts: pa.Array) -> Words:
    return Words.split([text.lower() + b" " + END_TOKEN for text in texts.to_pylist()])


@dataclass(frozen=True)
class _CommonTokens:
    """A broadcast cache of frequent tokens. Bucket collisions keep the more frequent token."""

    arrays: Broadcast

    @classmethod
    def of(cls, vocabulary: DataFrame, size: int) -> "_CommonTokens":
        """Cache at most `size` tokens, using the count histogram to pick a frequency cutoff."""
        histogram = vocabulary.groupBy("count").agg(count("*").alias("n_tokens"))
        top_counts = histogram.orderBy(desc("count")).limit(size + 1).toArrow()
        exceeds_size = np.cumsum(top_counts["n_tokens"].to_numpy()) > size
        cutoff = int(top_counts["count"].to_numpy()[exceeds_size].max(initial=0))
        top = vocabulary.filter(col("count") > cutoff).toArrow()
        top = top.sort_by([("count", "descending"), ("token", "ascending")])
        hashes = Words.split(top["token"].to_pylist()).hashes()
        buckets = np.full(
            _BUCKETS_PER_COMMON_TOKEN << (len(top) - 1).bit_length(), len(top), np.int32
        )
        np.minimum.at(
            buckets, hashes & (len(buckets) - 1), np.arange(len(top), dtype=np.int32)
        )
        entries = (np.append(top[name].to_numpy(), 0) for name in ("count", "place"))
        arrays = buckets, np.append(hashes, np.uint64(0)), *entries
        return cls(vocabulary.sparkSession.sparkContext.broadcast(arrays))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of the token in each hash's bucket, and a mask of cache hits."""
        buckets, cached_hashes, *_ = self.arrays.value
        ranks = buckets.take((hashes & (len(buckets) - 1)).view(np.int64)).astype(
            np.intp
        )
        return ranks, cached_hashes.take(ranks) == hashes

    def look_up(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each token's hash, slot, count and rank in slot; the last two are 0 on a miss."""
        *_, counts, slot_ranks = self.arrays.value
        hashes = words.hashes()
        ranks, is_cached = self._find(hashes)
        slots = assign_slots(words, np.where(is_cached, ranks, N_SLOTS))
        return hashes, slots, counts[ranks] * is_cached, slot_ranks[ranks] * is_cached

    def list_rare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each uncached ``token`` with its text's ``row_no`` and its ``offset`` in it."""
        for block in iter_blocks(batches):
            words = _tokenize(block["text"])
            misses = np.flatnonzero(~self._find(words.hashes())[1])
            rows = words.bounds.searchsorted(misses, "right") - 1
            locations = {
                "row_no": block["row_no"].take(rows),
                "offset": misses - words.bounds[rows],
            }
            yield pa.record_batch(locations | {"token": words.spellings(misses)})

    def read(
        self, block: pa.RecordBatch
    ) -> tuple[Words, np.ndarray, tuple[np.ndarray, ...]]:
        """Return the tokens, counts and model inputs for a block of `_with_rare_tokens` output."""
        words = _tokenize(block["text"])
        hashes, slots, counts, slot_ranks = self.look_up(words)
        n_rare = block["rare"].value_lengths().fill_null(0).to_numpy()
        offsets, *entries = (
            field.to_numpy() for field in block["rare"].flatten().flatten()
        )
        rare_indices = np.repeat(words.bounds[:-1], n_rare) + offsets
        counts[rare_indices], slot_ranks[rare_indices] = entries
        return words, counts, (hash_features(words, hashes, slots), slots, slot_ranks)


@contextmanager
def _with_rare_tokens(
    texts: DataFrame, vocabulary: DataFrame, common: _CommonTokens
) -> Iterator[DataFrame]:
    """Yield `texts` with a ``rare`` column of vocabulary entries for tokens missing from `common`.

    Texts and entries are checkpointed separately, joined lazily and released on context exit.
    """
    numbered = checkpoint(texts.withColumn("row_no", monotonically_increasing_id()))
    rare_tokens = numbered.mapInArrow(
        common.list_rare, "row_no long, offset long, token binary"
    )
    lookup = hint_hash_join_if_small(
        vocabulary, _SHORT_ROWS_PER_ENTRY * vocabulary.count()
    )
    # The join spreads a text's tokens across tasks, so map-side aggregation would not help.
    matched = rare_tokens.join(lookup, "token").repartition("row_no")
    entries = collect_list(struct("offset", "count", "place")).alias("rare")
    entries_by_row = checkpoint(matched.groupBy("row_no").agg(entries))
    try:
        yield numbered.join(entries_by_row, "row_no", "left").drop("row_no")
    finally:
        release(numbered, entries_by_row)


@dataclass(frozen=True)
class _Predictor:
    """The model state sent to executor tasks."""

    common: _CommonTokens
    tree: TokenTree
    weights: Broadcast

    def propose_changes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Train on a partition and yield each weight row's usage count and deltas, in chunks."""
        model = MaxEnt(aligned_copy(self.weights.value), self.tree)
        usage = np.zeros(len(model.weights), np.int64)
        for block in iter_blocks(batches):
            *_, inputs = self.common.read(block)
            model.descend(*inputs, usage)
        usage = usage.astype(np.float32).reshape(-1, _ROWS_PER_MESSAGE)
        deltas = (
            (model.weights - self.weights.value)
            .astype(np.float16)
            .reshape(len(usage), -1)
        )
        chunk_ids = np.flatnonzero(usage.any(axis=1))
        payloads = (
            pa.array(map(bytes, array[chunk_ids]), pa.binary())
            for array in (usage, deltas)
        )
        yield pa.record_batch([chunk_ids, *payloads], ["part", "uses", "changes"])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-text totals of known tokens, log counts and context adjustments."""
        model = MaxEnt(aligned_copy(self.weights.value), self.tree)
        for block in iter_blocks(batches, _SCORING_BLOCK_BYTES):
            words, counts, inputs = self.common.read(block)
            terms = {
                "n_known": (counts > 0).astype(np.int64),
                "count_term": np.log10(counts + SMOOTHING),
                "context_term": model.log_lifts(*inputs) / math.log(10),
            }
            sums = {
                name: np.add.reduceat(term, words.bounds[:-1])
                for name, term in terms.items()
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_tokens": words.per_text} | sums
            )


def _count_token_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_tokens(tokens: list[pa.Array]) -> pa.RecordBatch:
        counts = pa.chunked_array(tokens, pa.binary()).value_counts()
        return pa.record_batch(counts.flatten(), ["token", "count"])

    pending = []
    for block in iter_blocks(batches):
        pending.append(_tokenize(block["text"]).spellings())
        if sum(map(len, pending)) >= _TOKENS_PER_COUNT_BATCH:
            yield count_tokens(pending)
            pending = []
    yield count_tokens(pending)


def _assign_token_slots(counts: DataFrame, common_tokens: int) -> DataFrame:
    """Add each token's ``slot`` and rank in it (``place``), replacing the `counts` checkpoint."""
    common = _CommonTokens.of(counts.withColumn("place", lit(0)), common_tokens)

    @arrow_udf("long")
    def get_slot(tokens: pa.Array) -> pa.Array:
        return pa.array(common.look_up(Words.split(tokens.to_pylist()))[1])

    slot_groups = OrderedGroups(["slot"], ["count", "token"])
    with_slots = checkpoint(counts.withColumn("slot", get_slot("token")), counts)
    sliced = slot_groups.slice(with_slots)
    ranked = slot_groups.annotate(sliced, place=sum_preceding(lit(1))).drop(SLICE)
    return checkpoint(ranked.withColumn("place", col("place") + 1), with_slots, sliced)


def _average_weight_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each weight row's deltas across partitions, weighted by usage count."""
    totals, weighted_sums = {}, {}
    for batch in batches:
        for chunk_id, usage, deltas in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            usage = np.frombuffer(usage, np.float32).astype(float)[:, None]
            deltas = np.frombuffer(deltas, np.float16).reshape(len(usage), -1)
            totals[chunk_id] = totals.get(chunk_id, 0) + usage
            weighted_sums[chunk_id] = weighted_sums.get(chunk_id, 0) + usage * deltas
    means = (
        weighted_sums[chunk_id] / np.maximum(total, 1)
        for chunk_id, total in totals.items()
    )
    deltas = pa.array(
        [mean.astype(np.float32).tobytes() for mean in means], pa.binary()
    )
    yield pa.record_batch(
        [pa.array(list(totals), pa.int64()), deltas], ["part", "changes"]
    )


def _improved(predictor: _Predictor, texts: DataFrame) -> _Predictor:
    update_schema = "part long, uses binary, changes binary"
    updates = texts.mapInArrow(predictor.propose_changes, update_schema).repartition(
        "part"
    )
    averaged = checkpoint(
        updates.mapInArrow(_average_weight_updates, "part long, changes binary")
    )
    weights = predictor.weights.value.copy()
    chunks = weights.reshape(-1, _ROWS_PER_MESSAGE * SLOTS_PER_CLASS)
    for chunk_id, deltas in averaged.collect():
        chunks[chunk_id] += np.frombuffer(deltas, np.float32)
    release(averaged)
    predictor.weights.unpersist()
    return replace(
        predictor, weights=texts.sparkSession.sparkContext.broadcast(weights)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds the ``count`` of every ``token`` seen in training."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    predictor: _Predictor

    @classmethod
    def train(
        cls, docs: DataFrame, updates: int = 2, common_tokens: int = MAX_COMMON_TOKENS
    ) -> "LanguageModel":
        """Train for one epoch over `updates` splits of `docs`, averaging weights after each split.

        Null text is treated as empty, duplicate rows are counted each time, and empty input gives
        an empty vocabulary. Token counts are independent of partitioning; weights vary slightly.
        """
        split_id = pmod(xxhash64("doc_id"), max(updates, 1)).alias("share")
        texts = docs.select(split_id, text_bytes().alias("text"))
        partial_counts = texts.mapInArrow(
            _count_token_frequencies, "token binary, count long"
        )
        counts = checkpoint(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        vocabulary = _assign_token_slots(counts, common_tokens)
        n_tokens, n_distinct = vocabulary.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()

        common = _CommonTokens.of(vocabulary, common_tokens)
        tree = TokenTree.of(
            vocabulary.groupBy("slot", "count").count().collect(), SMOOTHING
        )
        weights = np.zeros((2 * WEIGHT_ROWS, SLOTS_PER_CLASS), np.float32)
        predictor = _Predictor(
            common, tree, docs.sparkSession.sparkContext.broadcast(weights)
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        with _with_rare_tokens(texts, vocabulary, common) as enriched:
            for update in range(updates):
                n_partitions = max(
                    parallelism, n_tokens // updates // TOKENS_PER_TRAINING_TASK
                )
                training_split = enriched.filter(col("share") == update).coalesce(
                    n_partitions
                )
                predictor = _improved(predictor, training_split)
        return cls(vocabulary, n_tokens, n_distinct, predictor)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the full text's log10 probability under the model, and ``base_score`` under the
        smoothed unigram model. Null or empty text is scored as just the end token. Rows are scored
        independently, regardless of ID. Other columns are ignored; empty input gives empty output.
        """
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        count_term = col("count_term")
        n_tokens = col("n_tokens")
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        log_tree_total = math.log10(self.predictor.tree.masses[-1])
        with _with_rare_tokens(
            texts, self.vocabulary, self.predictor.common
        ) as enriched:
            scores = enriched.mapInArrow(
                self.predictor.score, _SCORE_SUMS_SCHEMA
            ).select(
                "doc_id",
                "n_tokens",
                "n_known",
                (count_term - n_tokens * log_total).alias("base_score"),
                (count_term - n_tokens * log_tree_total + col("context_term")).alias(
                    "score"
                ),
            )
            return checkpoint(scores)
