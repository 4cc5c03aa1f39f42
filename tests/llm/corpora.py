"""Synthetic texts and reference implementations for the corpus operator tests."""

import os
import random
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from airwarden.llm.subwords import DEFAULT_FILE
from airwarden.llm.tasks import create_small_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

CLASHING_COLUMNS = (
    "block choice component_id count fingerprint id ids key label learn length n_salts offset "
    "original quality row salt score signatures size slot spans start"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudowords and about 30% English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo we zu ber dan fel gor hin".split()
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Apply `n_edits` random word replacements to `text`."""
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 40),
    -5: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "One",
    3: "Two WORDS",
    4: "ÉCOLE école İ ß\u00a0no\u2003break 漢字かな 😀😀 \x00\x1c end",
    5: generate_text(2, 300),
    6: generate_text(2, 300),
    7: generate_text(3, 70_000),
    8: "x" * 20_000,
    9: "the " * 500,
    2**63 - 1: generate_text(4, 25),
}

_SOURCES = (None, "web", "books")
_ROWS = [
    (
        doc_id,
        text,
        None if doc_id % 2 else "en",
        _SOURCES[doc_id % 3],
        len(text) if text else None,
    )
    for doc_id, text in EDGE_CASE_TEXTS.items()
]
EDGE_CASE_ROWS = [
    *_ROWS,
    *_ROWS[:5],
    (3, "Two WORDS, and more under the same id", None, None, 37),
    (None, "No id", "en", "web", 5),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return table(spark, texts.items(), "doc_id bigint, text string")


def index_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


@cache
def tokenizer(name: str = DEFAULT_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def tokenize_text(text: str | None, eos_id: int, name: str = DEFAULT_FILE) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]
