"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter
from itertools import combinations

from panelcast.runtime import create_local_df

SCHEMA = "doc_id long, text string"
# Output and intermediate column names used by operators, which input columns may collide with.
CONFLICTING_COLUMNS = (
    "node",
    "root",
    "key",
    "match",
    "result",
    "score",
    "spans",
    "kept",
    "a.b",
    "N_Tokens",
)

# Synthetic edge cases: unusual whitespace, scripts, symbols, special tokens and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "x",
    "  it's 12,345   o'clock ,\n\n they'll say \t ",
    "<s> </s> <unk> <|endoftext|> <0x0A>",
    "a\xa0  b  c　  d ▁ e▁▁ f\x85 g\x1c \x00 h",
    "İstanbul ǅ ß ﬁ é 😀😀 漢字かな交じり文 Ελληνικά русский",
    "a" * 30_000,
    "ab " * 40_000,
]


def prose(seed, n_words: int) -> list[str]:
    """Generate random words varied enough that n-grams do not repeat by chance."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnop"
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)]


def replace_random_words(words: list[str], seed, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    indices = random.Random(seed).sample(range(len(words)), n_edits)
    replacements = dict(zip(indices, prose(f"new {seed}", n_edits)))
    return [replacements.get(index, word) for index, word in enumerate(words)]


def table(spark, records):
    """Create a multi-partition DataFrame from (doc_id, text) records."""
    return create_local_df(spark, records, SCHEMA).repartition(3)


def documents(spark, texts):
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(docs):
    """Add a placeholder column to ``docs`` for each name in ``CONFLICTING_COLUMNS``."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(result, *output_columns: str) -> None:
    """Assert that :func:`with_conflicting_columns` columns are unchanged, except ``output_columns``."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    preserved_df = result.select(
        [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in output_columns]
    )
    assert set(preserved_df.first()) == {"mine"}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, width: int) -> list[tuple]:
    """Return all n-grams of ``width`` consecutive items."""
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def jaccard(left: Counter, right: Counter) -> float:
    """Return the weighted Jaccard similarity."""
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def smallest_connected(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(multisets: dict, threshold: float) -> dict:
    """Cluster multisets by all-pairs weighted Jaccard similarity."""
    edges = [
        (a, b)
        for a, b in combinations(multisets, 2)
        if jaccard(multisets[a], multisets[b]) >= threshold
    ]
    return smallest_connected(multisets, edges)
