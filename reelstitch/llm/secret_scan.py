"""Detect secrets in text with regex rules and Markov models, using only DataFrame functions.

The rules cover a few known secret formats. For other formats, two character-level Markov models are
trained on labelled samples: one on random strings and one on ordinary identifiers. A long run of
token characters is reported if it is much more likely under the random model.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    col,
    concat,
    concat_ws,
    elt,
    explode,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelstitch.llm.corpus import text_or_empty

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
MODEL_KIND = "markov"
MIN_TOKEN_LENGTH = 16
MIN_EVIDENCE_BITS = 12.0

# Weight of the character-class estimate in each transition probability. This smoothing prevents
# a bigram that is missing from the training samples from dominating the score.
BACKOFF = 0.2

# Common words in source code identifiers, used alongside corpus words to generate training samples.
PROGRAMMING_WORDS = """
    abstract account adapter address application array async attribute authentication background
    block buffer builder byte cache callback change check child class click client column component
    config connection container content context controller count create current database default
    delete description directory display document download element empty environment error event
    exception execute export factory fetch field file filter find format function get graph group
    handler header height http image implementation index initialize input instance interface
    invalid item job json key layout length library link list load lock manager mapping max memory
    message method model module name network next null number object offset option output package
    parameter parse path process project property provider proxy public query queue quick read
    request resource response result schema search server service session set size socket source
    start status storage stream string support switch system table test thread timeout transaction
    type unique unknown update user utility validation value version view width window worker write
""".split()

_N_ASCII_CODES = 128


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports the full match if `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


SECRET_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
)


def _character_class(character: str) -> str:
    char_classes = string.ascii_lowercase, string.ascii_uppercase, string.digits
    return next(
        (char_class for char_class in char_classes if character in char_class),
        character,
    )


def _transition_probabilities(counts: Mapping[str, int]) -> dict[str, float]:
    """Return P(second | first) for every bigram, smoothed with character-class transitions."""
    char_counts = Counter()
    class_pair_counts = Counter()
    class_counts = Counter()
    for (first, second), n in counts.items():
        char_counts[first] += n
        class_pair_counts[_character_class(first), _character_class(second)] += n
        class_counts[_character_class(first)] += n

    def probability(first: str, second: str) -> float:
        first_class = _character_class(first)
        second_class = _character_class(second)
        expected_count = class_pair_counts[first_class, second_class] / len(
            second_class
        )
        class_prob = (expected_count + 1) / (class_counts[first_class] + len(ALPHABET))
        bigram_prob = (counts.get(first + second, 0) + class_prob) / (
            char_counts[first] + 1
        )
        return (1 - BACKOFF) * bigram_prob + BACKOFF * class_prob

    return {
        first + second: probability(first, second)
        for first in ALPHABET
        for second in ALPHABET
    }


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios of random versus ordinary text for each ASCII bigram."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Train on the bigram counts of (``token``, ``is_random``) samples, ignoring nulls."""
        pattern = lit(f"(?=([{ALPHABET}]{{2}}))")
        bigram = explode(regexp_extract_all("token", pattern)).alias("pair")
        # Safe to collect: there are at most three rows per bigram in the alphabet.
        counts = (
            samples.select("is_random", bigram)
            .groupBy("is_random", "pair")
            .count()
            .collect()
        )
        random_probs, ordinary_probs = (
            _transition_probabilities(
                {bigram: n for label, bigram, n in counts if label is target}
            )
            for target in (True, False)
        )
        log_ratios = [0.0] * _N_ASCII_CODES**2
        for bigram, prob in random_probs.items():
            log_ratios[_N_ASCII_CODES * ord(bigram[0]) + ord(bigram[1])] = math.log2(
                prob / ordinary_probs[bigram]
            )
        return cls(tuple(log_ratios))

    def evidence(self, token: Column) -> Column:
        """Return an ASCII token's log-likelihood ratio in bits; positive suggests randomness."""
        ratios_json = json.dumps([round(ratio, 3) for ratio in self.log_ratios])
        ratios = from_json(lit(ratios_json), "array<double>")

        def make_state(code: Column, bits: Column) -> Column:
            return struct(code.alias("code"), bits.alias("bits"))

        def step(acc: Column, character: Column) -> Column:
            code = F.ascii(character)
            return make_state(
                code, acc["bits"] + get(ratios, _N_ASCII_CODES * acc["code"] + code)
            )

        return aggregate(split(token, ""), make_state(lit(0), lit(0.0)), step)["bits"]


def _generate_identifiers(words: Column) -> Column:
    """Generate identifiers in common naming styles from each word and the next two."""

    def build_identifier(word: Column, index: Column) -> Column:
        parts = [
            lower(get(words, (index + offset) % size(words))) for offset in range(3)
        ]
        capitalised = [initcap(part) for part in parts]
        seed = F.abs(F.hash(word, index).cast("long"))
        variants = [
            concat(*parts),
            concat(parts[0], *capitalised[1:]),
            concat(*capitalised),
            concat(capitalised[0], upper(parts[1]), (seed % 100).cast("string")),
            upper(concat_ws("_", *parts)),
            concat_ws("_", parts[0], seed.cast("string"), parts[1]),
            concat_ws(
                "-", parts[0], (seed % 9973).cast("string"), (seed % 97).cast("string")
            ),
            *(concat_ws(separator, *parts) for separator in "_-/="),
        ]
        return elt((seed % len(variants)).cast("int") + 1, *variants)

    return transform(words, build_identifier)


def _generate_random_strings(seed: Column) -> Column:
    """Encode the seed's SHA-256 digest in formats commonly used for keys."""
    digest = sha2(seed.cast("string"), 256)
    base64 = F.base64(unhex(digest))
    alphanumeric = regexp_replace(base64, "[+/=]", "")
    url_safe = translate(base64, "+/", "-_")
    return array(
        digest,
        upper(digest),
        base64,
        url_safe,
        upper(alphanumeric),
        lower(alphanumeric),
    )


def generate_labelled_samples(
    docs: DataFrame, n_documents: int = 500, n_random: int = 2000
) -> DataFrame:
    """Generate (``token``, ``is_random``) training samples for a corpus without labelled secrets.

    Negative samples are identifiers built from `PROGRAMMING_WORDS` and the words of about
    `n_documents` documents. Positive samples are `n_random` digests in each of six encodings.
    """
    spark = docs.sparkSession
    is_sampled = (
        pmod(xxhash64("doc_id", text_or_empty()), max(docs.count(), 1)) < n_documents
    )
    words = regexp_extract_all(text_or_empty(), lit(r"\b[A-Za-z]+\b"), 0)
    corpus_words = docs.filter(is_sampled).select(words.alias("words"))
    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    hashed_words = transform(
        vocabulary, lambda word: struct(F.hash(word, "id"), word.alias("word"))
    )
    code_words = spark.range(n_documents).select(
        array_sort(hashed_words)["word"].alias("words")
    )

    def label_tokens(df: DataFrame, tokens: Column, is_random: bool) -> DataFrame:
        return df.select(
            explode(tokens).alias("token"), lit(is_random).alias("is_random")
        )

    negatives = label_tokens(
        corpus_words.union(code_words), _generate_identifiers(col("words")), False
    )
    return negatives.union(
        label_tokens(spark.range(n_random), _generate_random_strings(col("id")), True)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling, which stays fast for texts with many matches."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals, lambda n, i: n + zeroifnull(get(totals, i - stride))
        )
        return when(stride < size(totals), updated).otherwise(totals)

    return aggregate(lit([1 << power for power in range(31)]), values, add_shifted)


def _matches(text: Column, rule: SecretRule) -> Column:
    """Return leftmost non-overlapping matches (``value``, ``end``) whose group is long enough."""
    pattern = lit(rule.pattern)
    gaps = split(text, rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    end_deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    candidates = zip_with(
        matches,
        _prefix_sums(end_deltas),
        lambda value, end: struct(value.alias("value"), end.alias("end")),
    )
    valid_matches = zip_with(
        candidates,
        regexp_extract_all(text, pattern, rule.group),
        lambda match, group: when(length(group) >= rule.min_length, match),
    )
    return when(text.rlike(rule.pattern), array_compact(valid_matches)).otherwise(
        array()
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = MIN_EVIDENCE_BITS
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) findings in the full ``text``.

    Offsets are zero-based, end-exclusive and in code points. Findings are sorted by start, then in
    `SECRET_RULES` order with model findings last; findings of different kinds may overlap. Null
    and empty texts have no findings. Each row is scanned independently, regardless of duplicates
    or ids, and other columns are preserved.
    """
    text = text_or_empty()
    token_rule = SecretRule(
        MODEL_KIND, f"[{ALPHABET}]{{{MIN_TOKEN_LENGTH},}}", MIN_TOKEN_LENGTH
    )
    model_matches = F.filter(
        _matches(text, token_rule),
        lambda match: model.evidence(match["value"]) >= min_bits,
    )
    findings = {rule.kind: _matches(text, rule) for rule in SECRET_RULES} | {
        MODEL_KIND: model_matches
    }

    def to_spans(order: int, matches: Column) -> Column:
        def to_span(match: Column) -> Column:
            start = (match["end"] - length(match["value"])).alias("start")
            return struct(start, lit(order).alias("order"), match["end"].alias("end"))

        return transform(matches, to_span)

    def to_finding(span: Column) -> Column:
        kind = get(lit(list(findings)), span["order"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    sorted_spans = sort_array(
        concat(*(to_spans(*entry) for entry in enumerate(findings.values())))
    )
    return docs.withColumn("secrets", transform(sorted_spans, to_finding))
