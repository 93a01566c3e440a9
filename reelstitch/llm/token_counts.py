"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds vocabulary matches in the text, and the Viterbi algorithm tracks
only the best score and its token count at each position. Behaviour follows the ``tokenizers``
library's unigram model: scores are summed in double precision, ties favour the path with the
longest last piece, and an out-of-vocabulary character may be skipped with a penalty.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterator, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, try_divide
from sentencepiece import SentencePieceProcessor

from reelstitch.llm.corpus import text_bytes

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0

# Limits on the per-task token count cache, which uses about 80 MB when full.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32

_MARKED_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")


class _TokenCountCache(dict):
    """A bounded cache of per-word token counts, computed on first access."""

    def __init__(self, count_fn: Callable[[str], int]):
        self._count = count_fn

    def __missing__(self, word: str) -> int:
        n_tokens = self._count(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens


class UnigramCounter:
    """Counts the tokens in the best segmentation for a vocabulary of scored pieces.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Otherwise,
    consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        has_multiword_pieces = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
        )
        self._words_are_independent = SPACE_MARK in scores and not has_multiword_pieces
        self._remembered = _TokenCountCache(self._viterbi)

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Build a counter from a model's vocabulary, excluding special tokens from matching."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (i for i in ids if not any(check(i) for check in special_checks))
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count(self, text: str) -> int:
        """Count the tokens in normalised text, where spaces are encoded as `SPACE_MARK`."""
        if not self._words_are_independent:
            return self._viterbi(text)
        return sum(
            map(self._remembered.__getitem__, _MARKED_WORD_PATTERN.findall(text))
        )

    def _matches(self, text: str) -> Iterator[tuple[int, tuple[int, float, bool]]]:
        """Iterate over pieces and unknown characters by end position, then longest first."""
        pieces = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return pieces
        unknown_piece = 1, self._unknown_score, True
        unknowns = (
            (end, unknown_piece)
            for end, char in enumerate(text)
            if char not in self._characters
        )
        return heapq.merge(pieces, unknowns, key=itemgetter(0))

    def _viterbi(self, text: str) -> int:
        # Both lists are indexed by a prefix's last position; index -1 holds the empty prefix.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, piece_score, is_unknown) in self._matches(text):
            if (score := scores[end - length] + piece_score) > scores[end]:
                n_added = 1
                if is_unknown:
                    starts_run = last_unknown != end - 1
                    n_added = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else int(starts_run)
                    )
                    last_unknown = end
                scores[end], counts[end] = score, counts[end - length] + n_added
        return counts[len(text) - 1]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text`` under a SentencePiece model.

    The model provides the normaliser and vocabulary, whose scores are treated as unigram scores.
    The model file only needs to be readable on the driver. Null and empty texts have 0 tokens.
    Each row is counted independently, regardless of duplicates or ids; other columns are preserved.
    """
    model_bytes = Path(model_path).read_bytes()

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        counter = UnigramCounter.of_model(model)
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            yield pa.array(
                [counter.count(model.normalize(text)) for text in decoded], pa.int64()
            )

    return docs.withColumn("n_tokens", count_pieces(text_bytes()))


def aggregate_token_counts(token_counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `count_tokens` output by `keys`: document count, token count, bytes per token."""
    return token_counts.groupBy(*keys).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        try_divide(F.sum(F.length(text_bytes())), F.sum("n_tokens")).alias(
            "bytes_per_token"
        ),
    )
