"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import functools
import operator
from array import array
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kerbline.llm.arrays import to_binary_array, lengths_to_offsets, slice_by_budget

ID_TYPE = np.dtype("<u4")
PORTION_BYTES = 2 << 20
MAX_CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 100


class TextEncoder:
    """A tokenizer whose definition is read on the driver and broadcast to the executors.

    Args:
        by_word: split texts into words and cache their token ids, which is several times faster.
            The result matches encoding the whole text if the tokenizer adds no prefix and starts a
            new token at whitespace after a word and at any of ``,.:;!?`` after a letter. This holds
            for byte-level and word-level BPE; disable it for tokenizers where it does not.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_path: str, *, by_word: bool = True
    ):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        # Python workers reuse broadcast values across tasks, so a cache stored here persists too.
        self._per_worker = spark.sparkContext.broadcast({"definition": tokenizer_json})
        self._by_word = by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Nulls yield no ids."""
        state = self._per_worker.value
        if "cache" not in state:
            state["cache"] = _WordCache(Tokenizer.from_str(state["definition"]))
        data, text_offsets = _string_buffers(
            texts.cast(pa.large_string()).fill_null("")
        )
        is_boundary = (
            _word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = _string_buffers(
            state["cache"].ids_of(to_binary_array(data, boundaries))
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def count(self, texts: Sequence[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(pa.array(texts, pa.large_string()))[1]).tolist()

    def encode_documents(
        self, batches: Iterable[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, EOS-terminated token ids and offsets, a few MB at a time."""
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slice_by_budget(sizes, PORTION_BYTES):
                ids, offsets = self.encode(batch["text"][row_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                # Arrow would otherwise retain its hash table memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()
                yield batch["doc_id"][row_slice], ids_with_eos, offsets + np.arange(
                    len(offsets)
                )


def _string_buffers(
    strings: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return functools.reduce(operator.ior, (data == byte for byte in byte_values))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over UTF-8 byte offsets, including the end."""

    def in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    # These lead byte ranges contain no whitespace. Never split after any other character.
    ends_non_space = in_range(data, 0x21, 0x7E)
    ends_non_space[1:] |= in_range(data[:-1], 0xC3, 0xDF)
    ends_non_space[2:] |= in_range(data[:-2], 0xE4, 0xEF) | (data[:-2] == 0xE0)
    is_letter = in_range(data | 0x20, ord("a"), ord("z"))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_space = _byte_mask(data, b" \n")
    is_punctuation = _byte_mask(data, b",.:;!?")
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (ends_non_space[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return starts


def _sort_keys(words: pa.LargeBinaryArray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes. Collisions are rare."""
    data, offsets = _string_buffers(words)
    byte_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.diff(offsets)
    prefix = byte_windows[offsets[:-1]] << (8 * np.maximum(8 - lengths, 0)).astype(
        np.uint64
    )
    suffix = np.where(lengths > 8, byte_windows[np.maximum(offsets[1:] - 8, 0)], 0)
    return prefix ^ (suffix + lengths.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)


class _WordCache:
    """Cache of token ids by word. When full, it evicts the newer half, as common words come early.

    A lookup binary-searches for the word's hash, then compares the words to rule out a collision.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        # The empty word is a sentinel with the maximum key, so every search stays in bounds.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._keys = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def ids_of(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        dict_encoded = words.dictionary_encode()
        keys = _sort_keys(dict_encoded.dictionary)
        key_order = np.argsort(keys)
        entries = np.empty(len(keys), np.int32)
        entries[key_order] = self._entries[np.searchsorted(self._keys, keys[key_order])]

        is_new = np.asarray(
            pc.not_equal(self._words.take(entries), dict_encoded.dictionary)
        )
        new_words = dict_encoded.dictionary.filter(is_new)
        new_indices = key_order[is_new[key_order]]
        entries[is_new] = len(self._words) + np.arange(len(new_indices))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(new_words.cast(pa.large_string()))]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        insert_positions = np.searchsorted(self._keys, keys[new_indices])
        self._keys = np.insert(self._keys, insert_positions, keys[new_indices])
        self._entries = np.insert(self._entries, insert_positions, entries[new_indices])

        ids = self._ids.take(entries).take(dict_encoded.indices)
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._keep(len(self._words) // 2)
        return ids

    def _keep(self, count: int) -> None:
        is_retained = self._entries < count
        self._keys, self._entries = self._keys[is_retained], self._entries[is_retained]
        self._words, self._ids = self._words[:count], self._ids[:count]

    def _encode(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Tokenize words, batching adjacent ones whose tokens cannot merge to cut call overhead."""
        data, offsets = _string_buffers(words)
        ends_in_space = np.asarray(pc.utf8_is_space(pc.utf8_slice_codeunits(words, -1)))
        unbatchable = np.flatnonzero(
            ends_in_space | ~_byte_mask(data[offsets[:-1]], b" \n")
        )
        batch_bounds = np.unique(
            np.r_[
                0 : len(words) : WORDS_PER_CALL,
                unbatchable,
                unbatchable + 1,
                len(words),
            ]
        )

        ids = array("I")
        token_starts = array("q")
        token_counts = array("q")
        for text in to_binary_array(data, offsets[batch_bounds]).to_pylist():
            encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([start for start, _ in encoding.offsets])
            token_counts.append(len(encoding))
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        batch_start, batch_end = (
            np.repeat(char_offsets[bound], token_counts)
            for bound in (batch_bounds[:-1], batch_bounds[1:])
        )
        id_offsets = np.searchsorted(
            np.minimum(batch_start + token_starts, batch_end - 1), char_offsets
        )
        return to_binary_array(np.asarray(ids, ID_TYPE), id_offsets)
