"""Shared tokenization helpers: vocabulary paths, word splitting and per-word caching."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import from_utf8_buffer, to_utf8_buffer

_CACHE_BYTES = 32 * 2**20


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of definite word ends over a UTF-8 buffer's offsets, including the end offset.

    A word ends where a space or line feed follows a non-whitespace character, or where a comma or
    period follows an ASCII letter. All non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    """
    prev_byte, next_byte = data[2:-1], data[3:]
    maybe_whitespace = (
        (prev_byte <= 0x20) | (data[1:-2] == 0xC2) | (data[:-3] - np.uint8(0xE1) < 3)
    )
    is_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[3:-1] = (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    ) & ~maybe_whitespace
    is_word_end[3:-1] |= ((next_byte == ord(",")) | (next_byte == ord("."))) & is_letter
    return is_word_end


def split_at_word_ends(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts using ``word_end_mask`` and return the flattened words and the count per text."""
    data, text_offsets = to_utf8_buffer(texts)
    is_boundary = word_end_mask(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


class WordCache:
    """Memoize an expensive per-word function, with least-frequently-used (LFU) eviction."""

    def __init__(
        self, function: Callable[[pa.Array], pa.Array], max_bytes: int = _CACHE_BYTES
    ):
        self._function = function
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._results = function(self._words)
        self._uses = np.zeros(0, np.int64)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        self._words = pa.concat_arrays([self._words, uncached_words])
        self._results = pa.concat_arrays(
            [self._results, self._function(uncached_words)]
        )
        self._uses = np.concatenate(
            [self._uses, np.zeros(len(uncached_words), np.int64)]
        )
        self._uses[cache_indices] += np.bincount(encoded.indices.to_numpy())
        results = self._results.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget_least_used()
        # Workers are reused across tasks, and the allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return results

    def _forget_least_used(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        self._uses = self._uses[keep_indices]
