"""Split texts into passages and extract a feature vector for each passage."""

import string

import numpy as np
import pyarrow as pa

from hirelake.llm.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    mix64,
    to_utf8_buffer,
)
from hirelake.llm.shingles import Words

PASSAGE_WORDS = 64

_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64
_NGRAM_WORDS = 3
_PASSAGE_BITS = 26


def _build_byte_class_table(*groups: str) -> np.ndarray:
    """Map each byte to the 1-based index of its group, or to 0 if it is in no group."""
    table = np.zeros(256, np.uint8)
    for class_id, group in enumerate(groups, 1):
        table[list(group.encode("latin-1"))] = class_id
    return table


# Treat non-ASCII bytes as lowercase letters to avoid bias against any script.
_LETTERS = (
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
)
_BYTE_CLASS = _build_byte_class_table(
    *_LETTERS, string.digits, " ", "\n", *string.punctuation
)
_EDGE_CLASS = _build_byte_class_table(*_LETTERS, string.digits, ".?!", ",;:")
_BYTE_CLASSES = int(_BYTE_CLASS.max()) + 1
_EDGE_CLASSES = int(_EDGE_CLASS.max()) + 1

NUM_FEATURES = _BYTE_CLASSES + _EDGE_CLASSES**2 + _MAX_WORD_LENGTH + _WORD_BUCKETS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` features per passage, and the passage count per text.

    Each text is split into equal passages of at most ``PASSAGE_WORDS`` words that cover all of it.
    A text without words is a single passage. Features are square roots of relative frequencies: of
    character classes, of word shapes, lengths and hash buckets, and of repeated words and n-grams.
    """
    data, byte_offsets = to_utf8_buffer(texts)
    words = Words.of(data, byte_offsets)
    sizes = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    passage_offsets = segment_offsets(sizes)
    text_ids = segment_ids(words.per_text)
    passage_ids = (
        passage_offsets[text_ids]
        + segment_positions(words.per_text)
        * sizes[text_ids]
        // words.per_text[text_ids]
    )
    num_passages = passage_offsets[-1]

    def histogram(
        ids: np.ndarray, bins: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    word_counts = histogram(passage_ids)
    byte_starts = np.append(words.starts, 0)[segment_offsets(word_counts.ravel())[:-1]]
    byte_starts[passage_offsets[:-1]] = byte_offsets[:-1]
    byte_counts = np.diff(byte_starts, append=len(data))
    byte_histogram = histogram(
        segment_ids(byte_counts), _BYTE_CLASS.take(data), _BYTE_CLASSES
    )

    first_byte_class = _EDGE_CLASS[data[words.starts]]
    last_byte_class = _EDGE_CLASS[data[words.starts + words.lengths - 1]]
    ngrams, ngram_counts = words.shingles(_NGRAM_WORDS)
    ngram_starts = segment_positions(ngram_counts, segment_offsets(words.per_text)[:-1])
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    word_histograms = [
        histogram(
            passage_ids,
            first_byte_class * _EDGE_CLASSES + last_byte_class,
            _EDGE_CLASSES**2,
        ),
        histogram(
            passage_ids,
            np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        histogram(
            passage_ids, (words.hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
        histogram(passage_ids[1:][is_adjacent_repeat]),
        histogram(_repeat_passage_ids(words.hashes, passage_ids, passage_ids)),
        histogram(
            _repeat_passage_ids(
                ngrams, text_ids[ngram_starts], passage_ids[ngram_starts]
            )
        ),
    ]
    ratios = [
        byte_histogram / np.maximum(byte_counts, 1)[:, None],
        np.hstack(word_histograms) / np.maximum(word_counts, 1),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(ratios, dtype=np.float32)), sizes


def _repeat_passage_ids(
    hashes: np.ndarray, scope_ids: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return the passage id of every hash that already occurred within its scope."""
    scoped_hashes = mix64(hashes + scope_ids.astype(np.uint64)).view(np.int64)
    keys = np.sort(scoped_hashes << _PASSAGE_BITS | passage_ids)
    repeats = keys[1:][keys[1:] >> _PASSAGE_BITS == keys[:-1] >> _PASSAGE_BITS]
    return repeats & (2**_PASSAGE_BITS - 1)
