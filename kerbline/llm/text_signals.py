"""Counts that describe one text, computed within its row by built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.llm.words import (
    WHITESPACE_WORD_PATTERN,
    evaluate_once,
    index_range,
    extract_matches,
    null_to_empty,
    shingle,
)

REPEAT_WINDOW_WORDS = 3
SYMBOL = r"[#*$%&|<>]"

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that for it with as was on be by at this from or are
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par pas au sur
    el y los del se las por con no una su para es al lo
""".split()


def compute_text_signals(text: Column) -> Column:
    """A struct of counts; all are 0 for a null or empty text. Words are parted by white space.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``, the code points in words
    - ``n_symbols``: characters among ``#*$%&|<>``
    - ``n_capitals``, and ``n_marks``: ASCII punctuation of any kind
    - ``n_stop_words``: how many different function words occur
    - ``n_lines`` that hold a word, and ``n_dup_lines`` of them that equal an earlier one
    - ``n_repeat_words``: words inside a three-word window that occurs more than once
    """
    text = null_to_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(text, F.lit(r"\p{Punct}")),
            "n_stop_words": F.size(
                F.array_distinct(F.filter(words, lambda w: w.isin(STOP_WORDS)))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _repeated_window_starts(words), _count_covered_words
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    filled_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    return evaluate_once(
        extract_matches(text, WHITESPACE_WORD_PATTERN),
        lambda words: evaluate_once(filled_lines, lambda lines: counts(words, lines)),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Sorting numbers finds the windows whose hash repeats; only those are compared as text."""

    def hash_and_start(start: Column) -> Column:
        window_hash = F.hash(
            *(words[start + step] for step in range(REPEAT_WINDOW_WORDS))
        )
        return F.shiftleft(window_hash.cast("long"), 32).bitwiseOR(start)

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        window = shingle(words, start, REPEAT_WINDOW_WORDS)
        return F.struct(window.alias("window"), start.alias("start"))

    hashed = F.transform(
        index_range(F.size(words) - REPEAT_WINDOW_WORDS + 1), hash_and_start
    )
    suspects = _entries_with_duplicate_keys(
        hashed, lambda packed: F.shiftright(packed, 32)
    )
    repeated = _entries_with_duplicate_keys(
        F.transform(suspects, spelled_out), lambda entry: entry["window"]
    )
    return F.sort_array(repeated["start"])


def _entries_with_duplicate_keys(
    entries: Column, leading_key: Callable[[Column], Column]
) -> Column:
    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (
                leading_key(entry) == leading_key(F.get(ordered, at - 1))
            )
            | (leading_key(entry) == leading_key(F.get(ordered, at + 1))),
        )

    return evaluate_once(F.sort_array(entries), beside_an_equal)


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, at: F.least(
            start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW_WORDS)
        ),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda total, words: total + words)
