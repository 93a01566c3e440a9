"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding needs independent minhashes for every hash table. Here each text gets two small
collections of half signatures, and every (left, right) pair is the key for one table (Christiani,
2019). The defaults build 256 tables of four minhashes each from 64 minhashes instead of 1,024.

1. Sketch every row and collapse identical texts into one node.
2. Drop half signatures that no other text shares, and pair the rest into bucket keys.
3. Compare each text with the minimum node in each of its buckets, using exact shingles.
4. Resolve buckets that still span several connected components, as happens with common
   boilerplate, exactly by prefix filtering (Xiao et al., 2008). No bucket is truncated or expanded
   into all pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    first,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelstitch.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    iter_block_slices,
    lengths_to_offsets,
    combine,
    mix64,
    find_run_starts,
)
from reelstitch.llm.corpus import (
    DOC_KEY,
    checkpoint,
    doc_key,
    pack_rows,
    text_bytes,
    dedup_packed_rows,
)
from reelstitch.llm.linking import Linker
from reelstitch.operators.joins import lookup_join
from reelstitch.workspace import release


@dataclass(frozen=True)
class TensoredMinHash:
    """LSH scheme that matches texts whose shingle Jaccard similarity is at least `percent` percent.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    `shingle_words` words has a single shingle, and a text with no words has none.
    """

    shingle_words: int = 5
    percent: int = 75
    halves_per_side: int = 16
    hashes_per_half: int = 2

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts share no bucket (4e-6 at the default threshold)."""
        side_miss_probability = (
            1 - similarity**self.hashes_per_half
        ) ** self.halves_per_side
        return 1 - (1 - side_miss_probability) ** 2

    def sketch(self, text: Column) -> Column:
        """Return a struct of ``n_shingles`` and ``halves`` (left half signatures, then right)."""

        @arrow_udf("n_shingles long, halves array<long>")
        def sketch_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._sketch(texts[block]) for block in iter_block_slices(texts)]
            )

        return sketch_texts(text)

    def shingle_hashes(self, text: Column) -> Column:
        """Return the distinct shingles as 64-bit hashes."""

        @arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            chunks = (
                self._distinct_shingles(texts[block])
                for block in iter_block_slices(texts)
            )
            return pa.concat_arrays(
                [
                    pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
                    for hashes, offsets in chunks
                ]
            )

        return hash_shingles(text)

    def are_similar(self, left: Column, right: Column) -> Column:
        """Check the Jaccard threshold exactly, comparing words rather than their hashes."""

        @arrow_udf("boolean")
        def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            pairs = zip(left_texts, right_texts)
            return pa.array(
                [self._is_similar(a.as_py(), b.as_py()) for a, b in pairs], pa.bool_()
            )

        return compare_texts(left, right)

    def can_be_similar(self, left: Column, right: Column) -> Column:
        """Check whether enough shingles remain to reach the threshold (positional filter).

        Assumes the current shingle is the first one the two texts share.
        """
        max_overlap = least(left["n_remaining"], right["n_remaining"])
        min_union = left["n_shingles"] + right["n_shingles"] - max_overlap
        return 100 * max_overlap >= self.percent * min_union

    def _shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _is_similar(self, left: bytes, right: bytes) -> bool:
        left_shingles = self._shingle_set(left)
        right_shingles = self._shingle_set(right)
        overlap = len(left_shingles & right_shingles)
        return 100 * overlap >= self.percent * (
            len(left_shingles) + len(right_shingles) - overlap
        )

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split([text.lower() for text in texts.to_pylist()])
        hashes, starts = words.spaced(words.hashes(), self.shingle_words)
        shingles = mix64(combine(hashes, range(self.shingle_words)))
        counts = np.maximum(words.per_text - self.shingle_words + 1, words.per_text > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n]) for start, n in zip(starts, counts)
        )
        shingle_sets = [values[find_run_starts(values)] for values in sorted_shingles]
        return np.concatenate(shingle_sets), lengths_to_offsets(
            [len(values) for values in shingle_sets]
        )

    def _sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self._distinct_shingles(texts)
        sizes = np.diff(offsets)
        values = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        n_halves = 2 * self.halves_per_side
        seeds = mix64(
            np.arange(1, n_halves * self.hashes_per_half + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        halves = np.zeros((n_halves, len(starts)), np.uint64)
        for seed_row in seeds.reshape(-1, n_halves):
            multipliers = seed_row.astype(np.uint32) | 1
            minhashes = np.array(
                [np.minimum.reduceat(values * m, starts) for m in multipliers]
            )
            halves = mix64(halves + seed_row[:, None] + minhashes)
        flat_halves = halves.T.ravel().view(np.int64)
        signatures = pa.ListArray.from_arrays(
            lengths_to_offsets(n_halves * (sizes > 0)), flat_halves
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), signatures], ["n_shingles", "halves"]
        )


def _find_shared_half_signatures(nodes: DataFrame, lsh: TensoredMinHash) -> DataFrame:
    """Collect each node's shared ``left`` and ``right`` halves, keeping nodes that have both."""
    halves = nodes.select("node", posexplode("halves").alias("index", "half"))
    shared_halves = (
        halves.groupBy("half").count().filter(col("count") > 1).select("half")
    )
    is_left = col("index") < lsh.halves_per_side
    halves_by_node = (
        lookup_join(halves, shared_halves, ["half"], "left_semi")
        .groupBy("node")
        .agg(
            collect_list(when(is_left, col("half"))).alias("left"),
            collect_list(when(~is_left, col("half"))).alias("right"),
        )
    )
    return halves_by_node.filter((size("left") > 0) & (size("right") > 0))


def _assign_lsh_buckets(halves: DataFrame) -> DataFrame:
    pairs = halves.withColumn("left", explode("left")).withColumn(
        "right", explode("right")
    )
    bucket_key = xxhash64("left", "right")
    return pairs.select(bucket_key.alias("group"), "node", lit(0).alias("traits"))


def _prefix_groups(node_texts: DataFrame, lsh: TensoredMinHash) -> DataFrame:
    """Group nodes by their prefix (rarest) shingles; similar texts must share at least one.

    Boilerplate shingles sort last, so they only group texts that are mostly boilerplate.
    """
    shingle_sets = node_texts.select(
        "node", lsh.shingle_hashes(col("content")).alias("shingles")
    )
    shingles = shingle_sets.select(
        "node",
        size("shingles").alias("n_shingles"),
        explode_outer("shingles").alias("group"),
    )
    shared_shingles = shingles.groupBy("group").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "group")
    n_remaining = row_number().over(frequency_window).cast("long")
    return (
        lookup_join(shingles, shared_shingles, ["group"], "inner")
        .withColumn("n_remaining", n_remaining)
        .filter(
            100 * col("n_remaining") >= lsh.percent * col("n_shingles").cast("long")
        )
        .select("group", "node", struct("n_shingles", "n_remaining").alias("traits"))
    )


def _find_canonical_documents(docs: DataFrame, lsh: TensoredMinHash) -> DataFrame:
    """Return each row's key, ``doc_id``, ``n_shingles`` and canonical document (``leader``)."""
    doc_struct = struct(*doc_key(), "doc_id").alias("document")
    digest = unhex(sha2(text_bytes(), 256)).alias("digest")
    sketched = docs.select(doc_struct, digest, lsh.sketch(text_bytes()).alias("sketch"))
    sketches = checkpoint(sketched.select("document", "digest", "sketch.*"))
    nodes = checkpoint(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("document").alias("first"), first("halves").alias("halves"))
        .withColumn("node", monotonically_increasing_id())
    )

    candidate_nodes = nodes.select("node", "first.*").join(
        _find_shared_half_signatures(nodes, lsh), "node"
    )
    texts = docs.select(*doc_key(), text_bytes().alias("content")).dropDuplicates(
        list(DOC_KEY)
    )
    candidates = checkpoint(texts.join(candidate_nodes, list(DOC_KEY)))
    node_texts = candidates.select("node", "content")

    linker = Linker(node_texts, lsh.are_similar)
    buckets = checkpoint(linker.unsettled(_assign_lsh_buckets(candidates)))
    unresolved_nodes = (
        linker.unsettled(linker.compare(buckets)).select("node").distinct()
    )
    prefixes = checkpoint(
        _prefix_groups(node_texts.join(unresolved_nodes, "node"), lsh), buckets
    )
    linker.settle(prefixes, lsh.can_be_similar)
    release(candidates, prefixes)

    labelled_nodes = linker.labelled(nodes.drop("halves"))
    canonical_docs = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    canonical_by_digest = lookup_join(
        labelled_nodes, canonical_docs, ["component"], "inner"
    ).select("digest", "leader")
    assignments = sketches.join(canonical_by_digest, "digest", "left").select(
        "document.*", "n_shingles", coalesce("leader", "document").alias("leader")
    )
    result = checkpoint(assignments, sketches, nodes)
    linker.close()
    return result


def find_near_duplicate_groups(
    docs: DataFrame, lsh: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is
    true if it equals the row's own ID. Null, empty and blank texts match nothing, and long texts
    are never truncated. Duplicate rows get identical results. Null IDs sort last, so
    ``component_id`` is null only if the component has no other IDs. Other columns are ignored, and
    empty input gives empty output.
    """
    component_id = col("leader.doc_id")
    return _find_canonical_documents(docs, lsh).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, lsh: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep exactly one row for each group's canonical document, with all its columns."""
    canonical_keys = (
        _find_canonical_documents(docs, lsh)
        .select("leader.*")
        .select(*DOC_KEY)
        .distinct()
    )
    return (
        dedup_packed_rows(pack_rows(docs))
        .join(canonical_keys, list(DOC_KEY), "left_semi")
        .select("row.*")
    )
