"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirelake.llm.arrays import (
    segment_offsets,
    segment_positions,
    mix64,
    to_utf8_buffer,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array(
    [byte > 0x20 and chr(byte) not in string.punctuation for byte in range(256)]
)
# UTF-8 prefixes of Latin-1, general and CJK punctuation; each is followed by one more byte.
_PUNCTUATION_BLOCKS = (b"\xc2", b"\xe2\x80", b"\xe3\x80")
_WIDE_PUNCTUATION = "[・！-／：-＠［-｀｛-･]"
# Matches one character of a script written without spaces between words.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch: each word's byte offset, length and hash, and the word count per text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, keep_punctuation: bool = True
    ) -> "Words":
        """Split ``to_utf8_buffer`` output on spaces, control characters and optionally punctuation."""
        in_word = data > 0x20 if keep_punctuation else _non_punctuation_mask(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        per_text = np.diff(np.searchsorted(starts, offsets))
        return cls(starts, lengths, _hash_spans(data, starts, lengths), per_text)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each ``width``-word shingle, in order, and the shingle count per text.

        A shorter text yields one shingle of all its words, and a text without words yields none.
        """
        offsets = segment_offsets(self.per_text + width - 1)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[segment_positions(self.per_text, offsets[:-1])] = self.hashes
        rolling_hashes = padded[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift - width]
        sizes = np.maximum(self.per_text - width + 1, np.minimum(self.per_text, 1))
        return mix64(rolling_hashes[segment_positions(sizes, offsets[:-1])]), sizes


def compute_shingles(
    texts: pa.Array, width: int, keep_punctuation: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the texts and return their shingles in the format of ``Words.shingles``."""
    return Words.of(*to_utf8_buffer(pc.utf8_lower(texts)), keep_punctuation).shingles(
        width
    )


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased words without punctuation.

    Each ``UNSPACED_SCRIPTS`` character is treated as a separate word.
    """
    texts = pc.utf8_lower(texts)
    data, offsets = to_utf8_buffer(texts)
    # Both patterns only match characters with these lead bytes, so most texts skip the regexes.
    if ((data >= 0xE0) & (data != 0xE2)).any():
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        data, offsets = to_utf8_buffer(
            pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 ")
        )
    return Words.of(data, offsets, keep_punctuation=False)


def _non_punctuation_mask(data: np.ndarray) -> np.ndarray:
    in_word = _IS_WORD_BYTE.take(data)
    for prefix in _PUNCTUATION_BLOCKS:
        starts = np.flatnonzero(data == prefix[0])
        starts = starts[data[starts + len(prefix) - 1] == prefix[-1]]
        in_word[starts[:, None] + np.arange(len(prefix) + 1)] = False
    return in_word


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each non-empty span in full, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    unaligned_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = segment_positions(chunk_counts) << 3
    values = unaligned_view[np.repeat(starts, chunk_counts) + chunk_offsets]
    values &= _BYTE_MASKS.take(
        np.repeat(lengths, chunk_counts) - chunk_offsets, mode="clip"
    )
    prefix_sums = np.cumsum(
        mix64(values + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER)
    )
    return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
