"""Exact deduplication of new documents against an index of historical documents.

Texts are duplicates if they match after removing ASCII whitespace; null is treated as empty. The
canonical document (``winner``) is the one with the most code points, with ties broken by document
order.

The index is a table of shards. Each has a minimal perfect hash over its distinct SHA-256 digests,
whose slots store the full digest, the canonical document's locator and the row count. A lookup
matches only if the slot stores the same digest; unmatched rows are grouped among themselves. To
rule out hash collisions, each duplicate is compared byte for byte with the canonical text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from reelstitch.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    checkpoint,
    doc_key,
    prefilter_documents,
    text_or_empty,
)
from reelstitch.llm.perfect_hash import PerfectHash
from reelstitch.operators.joins import lookup_join
from reelstitch.session import get_shuffle_partitions

DIGESTS_PER_SHARD = 1 << 16

_LOCATOR_TYPE = "struct<shortness: int, doc_rank: long, doc_hash: long, doc_id: long>"
_SLOT_TYPE = f"struct<digest: binary, winner: {_LOCATOR_TYPE}, n_rows: long>"
_SHARD_SCHEMA = (
    f"shard int, level_sizes array<long>, bits binary, slots array<{_SLOT_TYPE}>"
)

DigestFn = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _normalized_text() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )


def _compute_fingerprints(docs: DataFrame, digest: DigestFn) -> DataFrame:
    """Return each row's ``digest`` and ``locator``, a key that sorts canonical documents first."""
    negated_length = (-length(text_or_empty())).alias("shortness")
    locator = struct(
        negated_length, *doc_key(), col("doc_id").cast("long").alias("doc_id")
    )
    return docs.select(digest(_normalized_text()), locator.cast(_LOCATOR_TYPE)).toDF(
        "digest", "locator"
    )


def _keys(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("digest"), n_shards).cast("int")


def _build_shard(entries: pa.Table) -> pa.Table:
    keys = _keys(entries["digest"])
    perfect_hash = PerfectHash.build(keys)
    slots = entries.drop_columns("shard").take(np.argsort(perfect_hash.slots(keys)))
    fields = [column.combine_chunks() for column in slots.columns]
    slot_array = pa.ListArray.from_arrays(
        [0, len(slots)], pa.StructArray.from_arrays(fields, slots.column_names)
    )
    columns = [
        entries["shard"][:1],
        [perfect_hash.level_sizes],
        [perfect_hash.bits],
        slot_array,
    ]
    return pa.table(columns, ["shard", "level_sizes", "bits", "slots"])


def _probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    matches = pa.nulls(len(probes), shard.schema.field("slots").type.value_type)
    if len(shard) and len(probes):
        perfect_hash = PerfectHash(
            shard["level_sizes"][0].as_py(), shard["bits"][0].as_py()
        )
        keys = _keys(probes["digest"])
        slots = shard["slots"][0].values
        slot_indices = perfect_hash.slots(keys)
        is_unmatched = (_keys(slots.field("digest").take(slot_indices)) != keys).any(
            axis=1
        )
        matches = slots.take(pa.array(slot_indices, mask=is_unmatched))
    return probes.drop_columns(["shard", "lane"]).append_column("slot", matches)


@dataclass(frozen=True)
class DigestIndex:
    """An index of a corpus's distinct digests, stored as `n_shards` rows of bounded size."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, history: DataFrame, digest: DigestFn = sha256) -> "DigestIndex":
        """Build an index from documents. `digest` must hash normalised text to 32 bytes."""
        return cls.of_fingerprints(_compute_fingerprints(history, digest))

    @classmethod
    def of_fingerprints(cls, fingerprints: DataFrame) -> "DigestIndex":
        """Build an index from precomputed ``digest`` and ``locator`` columns."""
        min_shards = math.ceil(fingerprints.count() / DIGESTS_PER_SHARD)
        n_shards = max(min_shards, get_shuffle_partitions(fingerprints.sparkSession))
        entries = fingerprints.groupBy("digest").agg(
            F.min("locator").alias("winner"), count("*").alias("n_rows")
        )
        by_shard = entries.withColumn("shard", _shard_id(n_shards)).groupBy("shard")
        return cls(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA), n_shards)

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.shards.withColumn("n_shards", lit(self.n_shards)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        shards = spark.read.parquet(path)
        return cls(
            shards.drop("n_shards"), shards.agg(F.max("n_shards")).first()[0] or 1
        )

    def lookup(self, probes: DataFrame, n_probes: int) -> DataFrame:
        """Add each probe's matching ``slot``, or null if its digest is not in the index.

        `probes` must have distinct digests and at most `n_probes` rows. When probes far outnumber
        index entries, they are salted by ``lane`` and each shard is replicated per salt value.
        """
        n_salts = math.ceil(max(n_probes, 1) / (self.n_shards * DIGESTS_PER_SHARD))
        salt = pmod(F.hash("digest"), n_salts)
        salted = probes.withColumns({"shard": _shard_id(self.n_shards), "lane": salt})
        replicas = self.shards.withColumn(
            "lane", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        cogrouped = salted.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(
            _probe_shard, f"{probes.schema.toDDL()}, slot {_SLOT_TYPE}"
        )


def _select_canonical_candidates(
    fingerprints: DataFrame, index: DigestIndex
) -> DataFrame:
    """Add the canonical locator (``winner``) and ``group_size`` for each row's digest.

    Historical rows (``is_new`` is false) contribute to these values only through the index.
    """
    new_doc_stats = fingerprints.groupBy("digest").agg(
        F.min(when(col("is_new"), col("locator"))).alias("challenger"),
        count_if("is_new").alias("n_new"),
    )
    groups = index.lookup(new_doc_stats, fingerprints.count()).select(
        "digest",
        least("slot.winner", "challenger").alias("winner"),
        (zeroifnull("slot.n_rows") + col("n_new")).alias("group_size"),
    )
    return fingerprints.drop("is_new").join(groups, "digest")


def _resolve_hash_collisions(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Recompute ``winner`` and ``group_size`` by text where different texts share a digest."""
    duplicates = candidates.filter(col("group_size") > 1).select(
        "locator.*", "locator", "winner"
    )
    keyed = prefilter_documents(docs, duplicates).select(
        *doc_key(), _normalized_text().alias("text")
    )
    joined = lookup_join(keyed, duplicates.distinct(), DOC_KEY, "inner")
    texts = checkpoint(joined.select("locator", "winner", "text"))

    canonical = texts.filter(col("locator") == col("winner"))
    canonical = canonical.groupBy("winner").agg(first("text").alias("winning_text"))
    pairs = lookup_join(texts, canonical, ["winner"], "inner")
    collisions = (
        pairs.filter(col("text") != col("winning_text")).select("winner").distinct()
    )
    collisions = checkpoint(collisions)

    colliding_rows = texts.join(collisions, "winner", "left_semi").drop("winner")
    groups = colliding_rows.groupBy("text").agg(
        struct(F.min("locator").alias("winner"), count("*").alias("group_size")).alias(
            "truth"
        )
    )
    regrouped = lookup_join(colliding_rows, groups, ["text"], "inner").select(
        "locator", "truth"
    )
    return checkpoint(regrouped.distinct(), texts, collisions)


def find_exact_duplicates(
    new_docs: DataFrame,
    history: DataFrame,
    index: DigestIndex | None = None,
    digest: DigestFn = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every input row.

    `index` is the index of `history`, and is built if not given. A new document replaces the
    historical canonical document if it ranks higher. Null, empty and whitespace-only texts are all
    equal, and long texts are compared without truncation. Repeated rows count as duplicates, and
    exactly one row per group is kept. Null IDs sort last when breaking ties. Other columns are
    ignored, and either DataFrame may be empty.
    """
    docs = history.select("doc_id", "text").unionByName(
        new_docs.select("doc_id", "text")
    )
    old = _compute_fingerprints(history, digest).withColumn("is_new", lit(False))
    new = _compute_fingerprints(new_docs, digest).withColumn("is_new", lit(True))
    fingerprints = checkpoint(
        old.union(new).withColumn("row_no", monotonically_increasing_id())
    )
    index = index or DigestIndex.of_fingerprints(fingerprints.filter(~col("is_new")))
    candidates = checkpoint(
        _select_canonical_candidates(fingerprints, index), fingerprints
    )

    corrections = _resolve_hash_collisions(docs, candidates)
    verified = candidates.join(corrections, "locator", "left").withColumns(
        {name: coalesce(f"truth.{name}", name) for name in ("winner", "group_size")}
    )
    canonical = verified.filter(
        (col("locator") == col("winner")) & (col("group_size") > 1)
    )
    first_rows = canonical.groupBy("locator").agg(F.min("row_no").alias("row_no"))
    rows = verified.join(
        first_rows.select("row_no", lit(True).alias("wins")), "row_no", "left"
    )
    return rows.select(
        "locator.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        coalesce("wins", col("group_size") == 1).alias("kept"),
        "digest",
    )
