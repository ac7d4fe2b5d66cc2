"""Simple-8b encoding (Anh and Moffat, 2010), which packs as many integers as fit into each 64-bit word.

The top 4 bits of a word are a selector that defines the layout of its 60-bit payload. Selector 0
marks an escape word, which stores the previous value's overflow bits (those beyond the low 60)
instead of a new value. Words never span blocks of ``BLOCK_VALUES`` values, so any block can be
decoded independently given its offset.
"""

import numpy as np

from kerbline.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 512
PAYLOAD_BITS = 60
ESCAPE, SINGLE = 0, 15

# Values per word and bits per value, indexed by selector.
COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(PAYLOAD_BITS // count if count else 0 for count in COUNTS)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers, returning the code words and block offsets.

    The offsets index into the code words and include a final end offset.
    """
    best_selectors = _densest_selectors(values)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in _distinct_selectors(selectors):
        word_indexes = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indexes]
        payload = np.zeros(len(word_indexes), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][value_offsets].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indexes] |= payload & _bit_mask(PAYLOAD_BITS)

    single_value_indexes = np.flatnonzero(selectors == SINGLE)
    overflow_bits = (
        values[starts[single_value_indexes]].astype(np.uint64) >> PAYLOAD_BITS
    )
    overflow_indexes = single_value_indexes[overflow_bits > 0]
    offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )
    words = np.insert(words, overflow_indexes + 1, overflow_bits[overflow_bits > 0])
    return words, offsets + np.searchsorted(overflow_indexes, offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode all values in one or more complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(np.array(COUNTS, np.uint8)[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in _distinct_selectors(selectors):
        word_indexes = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indexes]
        payload = words[word_indexes]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][value_offsets] = (payload >> (slot * width)) & _bit_mask(
                width
            )
    escape_indexes = np.flatnonzero(selectors == ESCAPE)
    values[starts[escape_indexes] - 1] |= words[escape_indexes] << PAYLOAD_BITS
    return values


def decode_range(
    words: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the values at positions ``[start, stop)``, decoding only the blocks that contain them."""
    first_block = start // BLOCK_VALUES
    end_block = -(-stop // BLOCK_VALUES)
    base_offset = first_block * BLOCK_VALUES
    values = decode(words[offsets[first_block] : offsets[end_block]])
    return values[start - base_offset : stop - base_offset]


def _bit_mask(bits: int) -> int:
    return (1 << bits) - 1


def _distinct_selectors(selectors: np.ndarray) -> list[int]:
    return np.flatnonzero(np.bincount(selectors)).tolist()


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position.

    If a selector fits, every sparser selector also fits.
    """
    best_selectors = np.full(len(values), SINGLE, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.uint16), len(values)
    )
    window_max = values
    for selector in range(SINGLE - 1, ESCAPE, -1):
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max <= _bit_mask(WIDTHS[selector])
        fits &= remaining_in_block[: len(fits)] >= COUNTS[selector]
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a greedy scan vectorized across blocks."""
    counts = np.array(COUNTS)
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_VALUES > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
