"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu én öl".split()

# Column names that collide with operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "doc_rank",
    "doc_hash",
    "node",
    "component",
    "group",
    "size",
    "count",
    "lines",
    "removed",
    "spans",
    "copies",
    "score",
    "kept",
    "original",
    "source_key",
    "_position",
    "a.b c",
)


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(rng, n):
    return " ".join(words(rng, n))


def replace_random_words(rng, text, n_replacements):
    """Return the text with `n_replacements` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = random_text(rng, 1) + "y"
    return " ".join(tokens)


def make_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    padded_rows = [(*row, "xx", "web")[:4] for row in rows]
    return make_df(
        spark, SCHEMA, [(*row, len(row[1] or "")) for row in padded_rows]
    ).repartition(3)


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_rows():
    """Return edge-case document rows.

    Covers nulls in every column; blank, long and repetitive texts; ties; duplicate IDs and rows.
    """
    rng = random.Random(7)
    shared_text = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    return [
        (1, None, "xx", "web"),
        (2, "", "xx", "web"),
        (3, " \t\r\n\v\f", None, "web"),
        (4, shared_text, "xx", None),
        (4, shared_text, "xx", None),
        (5, shared_text, "xx", "books"),
        (5, random_text(rng, 40), "xx", "books"),
        (None, shared_text, None, None),
        (None, random_text(rng, 50), "xx", "web"),
        (None, None, None, None),
        (6, long_text, "xx", "books"),
        (7, "intro " + replace_random_words(rng, long_text, 3), "xx", "web"),
        (8, "a" * 3000, "xx", "web"),
        (9, "la " * 2000, "xx", "web"),
        (10, "\U0001f600 \x00 naïve TEXT !", "xx", "web"),
        (11, "12 34 -- 56", "xx", "web"),
        (-(2**63), "Two Words", "xx", "web"),
        (2**63 - 1, "two\twords", "xx", "web"),
    ]


def tokenize_on_ascii_whitespace(text):
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def tokenize_alphanumeric(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_components(n_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]
