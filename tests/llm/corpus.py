"""Synthetic text data for tests."""

import random

from xxhash import xxh64_intdigest

SCHEMA = "doc_id long, text string"
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "text_hash",
    "kept",
    "n_rows",
    "range_no",
    "fingerprint",
    "shard",
    "odd.name",
]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "né",
    "vo",
    "ix",
    "bur",
    "da",
    "pel",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random sentences of synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def replace_random_words(rng: random.Random, text: str, fraction: float) -> str:
    """Replace the given fraction of the text's words with random ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), round(fraction * len(words))):
        words[i] = generate_text(rng, 1)
    return " ".join(words)


def by_id(row: tuple) -> tuple:
    """Return a sort key matching the operators' row order: doc_id (nulls last), then text hash."""
    return (
        row[0] is None,
        row[0] or 0,
        xxh64_intdigest((row[1] or "").encode(), seed=42),
    )


def make_skewed_id_rows(texts: list[str], hot_id: int | None) -> list[tuple]:
    """Build sequentially numbered (doc_id, text) rows, assigning `hot_id` to every third row."""
    return [(i if i % 3 else hot_id, text) for i, text in enumerate(texts)]


def _make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    shared_text = generate_text(rng, 40)
    duplicate_text = generate_text(rng, 30)
    return [
        (-5, shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, shared_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text(rng, 25)),
        (6, f"{generate_text(rng, 50)}\n{shared_text}"),
        (7, "Ünïcödé \N{NO-BREAK SPACE} 漢字 😀 it's <|endoftext|> 1,234.5  x\n\n"),
        (8, generate_text(rng, 70_000)),
        (2**40, "one"),
        (None, generate_text(rng, 20)),
        (None, shared_text),
    ]


EDGE_CASE_ROWS = _make_edge_case_rows()
