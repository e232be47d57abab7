"""Small made-up document rows, odd ones included, for the operators' tests."""

import random

from pyspark.sql import Row

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta", "ve"]) for _ in range(rng.randint(1, 4)))
            for _ in range(words)]


def edited(words: list[str], seed: int, edits: int) -> list[str]:
    rng, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**6)}"
    return out


def documents(spark, texts, extra: bool = False):
    """A documents table; ``extra`` adds a column whose name operators use inside."""
    rows = [Row(doc_id=i, text=t, lang=None, source="s", n_chars=len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.selectExpr("*", "'x' as key", "1 as n") if extra else df


ODD_TEXTS = [None, "", " \t\n ", "one", "ONE", "one two three", "One\ttwo\r\nthree", "é Ü ñ", " one two",
             "a " * 20000, "same text again and again", "same text again and again"]
