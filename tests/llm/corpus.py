"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "so", "ba"],
    "bb": ["sch", "ung", "ei", "ch", "ü", "ver", "tz"],
    "cc": ["жа", "по", "ст", "ни", "ко", "ра", "ль"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !!",
    "a\u00a0b\u2003c\x1cd\x00e \x0b\x0c f",
    "ÉCOLE İstanbul \u212aelvin 😀 日本語のテキスト",
    "  it's <|endoftext|> they'll\n\n\n  go  ",
    "z" * 30_000,
    "again " * 3_000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "words row node root shard _shard key score kept tile group digest length rank".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate sentences of synthetic words; short words are far more frequent than long ones."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))

    return " ".join(
        generate_word() + "." * (rng.random() < 0.1) for _ in range(n_words)
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark, texts: Iterable[str | None], extra_rows=(), lang: str | None = "aa"
):
    """Build a documents DataFrame that includes the conflicting columns.

    ``texts`` are assigned ids from 0, followed by the ``(doc_id, text, lang)`` extra rows.
    """
    rows = [*((doc_id, text, lang) for doc_id, text in enumerate(texts)), *extra_rows]
    full_rows = [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    return add_conflicting_columns(
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return add_conflicting_columns(df.coalesce(3))


def add_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
