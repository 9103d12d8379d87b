"""Small made-up corpora for the operator tests, with the odd rows that every operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, n_words long, items string, score string"


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    """Invented words; the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(alphabet) for _ in range(pick.randint(2, 7))) for _ in range(n))


def documents(spark, texts, langs=None):
    """Documents with extra columns that share names with computed ones."""
    rows = [(k, t, (langs or {}).get(k), -1, "mine", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n\t", "one", "one", "été 日本 \U0001f44d", "a " * 30_000, "x" * 5000, "UPPER lower\n\nlower UPPER"]
