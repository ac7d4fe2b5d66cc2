"""Column expressions for splitting text into words and shingles, using only Spark built-ins."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of digits, ASCII letters and non-ASCII characters.
PLAIN_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array if ``text`` is null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def plain_words(text: Column) -> Column:
    """Split ``text`` into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return F.transform(extract_matches(text, PLAIN_WORD_PATTERN), lower_ascii)


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def shingle_starts(words: Column, size: int) -> Column:
    """Return shingle start indices. A non-empty array shorter than ``size`` yields one shingle."""
    return index_range(
        F.greatest(F.size(words) - size + 1, F.least(F.size(words), F.lit(1)))
    )


def shingle(words: Column, start: Column, size: int) -> Column:
    """Join up to ``size`` words with spaces, beginning at index ``start``."""
    return F.concat_ws(" ", *(F.get(words, start + offset) for offset in range(size)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark may inline a named column into the lambda of an array function and then re-evaluate it
    for every element. Binding the value to a lambda argument prevents this.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def min_required_overlap(size: Column, containment: float) -> Column:
    """Return ``ceil(size * containment)``, using decimals to avoid floating-point error."""
    if not 0 < containment <= 1:
        raise ValueError(
            f"A containment threshold lies above 0 and at most at 1: {containment}"
        )
    return F.ceil(size * F.lit(containment).cast("decimal(10, 9)")).cast("int")
