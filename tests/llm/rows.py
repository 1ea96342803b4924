"""Small document tables for the tests; every text is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar dune ember fjord grove heath inlet jetty knoll ledge marsh north oasis pond quay ridge shoal tarn".split()


def prose(seed: int, n_words: int, line: int = 12) -> str:
    """Random words in lines of ``line`` words that end in a full stop."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + line]).capitalize() + "." for i in range(0, n_words, line))


def odd_texts() -> list[str | None]:
    """Missing, empty, blank, tiny, non-Latin, repeated and very long texts."""
    return [
        None, "", " ", "\n", " \t\n\x0b ", "one", "One two", "a b c d", "A b C d", "!!! ???", "12 34", "Привет мир это короткий текст",
        "x\n x \nX\n\n", "word " * 30_000, prose(1, 40), prose(1, 40), prose(1, 40).upper(), "no break space here",
    ]


def documents(spark: SparkSession, texts: list[str | None], langs: list[str | None] | None = None) -> DataFrame:
    """Rows with ids from 0; every third has no source."""
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, None if i % 3 else "web", None if t is None else len(t)) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)


def family(seed: int, n_words: int, edits: list[int]) -> list[str]:
    """Copies of one text with so many words changed in each, spread over the text."""
    words = prose(seed, n_words).replace("\n", " ").split()
    copies = []
    for k, n in enumerate(edits):
        changed = list(words)
        for j in range(n):
            changed[(j * n_words) // max(n, 1) + k % 3] = f"edit{k}x{j}"
        copies.append(" ".join(changed))
    return copies
