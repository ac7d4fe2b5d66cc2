"""Documents that are made up for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = "ka lo mi ren tus al ve no dor is pe shu".split()
FUNCTION_WORDS = "the of and to a in is that for it with as".split()

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    words window token text_hash fingerprint score kept n_words row document votes start length
    offset ids host path verdict key payload parts count quality first
""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate text that mixes pseudo-words with English function words, one sentence per line."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if position % 3 == 0 else pseudo_word
        return word + (".\n" if position % 17 == 16 else " ")

    return "".join(map(generate_word, range(n_words))).strip()


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, generate_prose(1, 70)),
    (None, None),
    (4, generate_prose(2, 80)),
    (4, generate_prose(2, 80)),
    (4, generate_prose(3, 90)),
    (5, "Two Words"),
    (-6, "ÉCOLE École İ K  x y 😀 z\x00z A_B a-b\x1cc <|endoftext|> it's"),
    (1 << 40, generate_prose(4, 40_000)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMN_NAMES`` missing from ``df``."""
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("extra")))
