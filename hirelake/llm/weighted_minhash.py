"""Weighted Jaccard similarity and weighted MinHash, whose collision probability equals it.

Hashes are computed with improved consistent weighted sampling (Ioffe, ICDM 2010).
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from hirelake.llm.arrays import mix64
from hirelake.llm.tfidf import TERM_DTYPE

_TERMS_PER_BATCH = 128


def band_keys(terms: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """Return one LSH key per band. At similarity s, each collides with probability s**band_rows."""
    samples = weighted_samples(terms, bands * band_rows)
    positional_hashes = mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return positional_hashes.reshape(bands, band_rows).sum(axis=1).view(np.int64)


def intersection_weight(left: Column | str, right: Column | str) -> Column:
    """Sum the minimum weight of each shingle shared by two non-empty vectors."""

    @arrow_udf("bigint")
    def sum_min_weights(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        sums = [
            np.minimum(terms["weight"], right_weights).sum()
            for terms, right_weights in _align_weights(lefts, rights)
        ]
        return pa.array(sums, pa.int64())

    return sum_min_weights(left, right)


def surplus_shingles(left: Column | str, right: Column | str) -> Column:
    """Return the shingles weighted higher in ``left`` than in ``right``. Both must be non-empty."""

    @arrow_udf("array<bigint>")
    def find_surplus(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        surplus = [
            terms["shingle"][terms["weight"] > right_weights]
            for terms, right_weights in _align_weights(lefts, rights)
        ]
        return pa.array(
            [shingles.view(np.int64) for shingles in surplus], pa.list_(pa.int64())
        )

    return find_surplus(left, right)


def weighted_samples(terms: np.ndarray, count: int) -> np.ndarray:
    """Draw and hash ``count`` consistent (shingle, level) samples. Weights must be positive."""
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    sample_idx = np.arange(count)
    for start in range(0, len(terms), _TERMS_PER_BATCH):
        batch = terms[start : start + _TERMS_PER_BATCH]
        uniform = _uniforms(batch["shingle"], count)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        level = np.floor(np.log(batch["weight"], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        batch_min = log_a[sample_idx, min_idx]
        sampled_level = level[sample_idx, min_idx].astype(np.uint64)
        hashes = mix64(mix64(batch["shingle"][min_idx]) + sampled_level)
        samples = np.where(batch_min < min_log_a, hashes, samples)
        min_log_a = np.minimum(batch_min, min_log_a)
    return samples


def _align_weights(
    lefts: pa.Array, rights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each left vector with the weights of its shingles in the right vector (0 if absent)."""
    for blobs in zip(lefts, rights):
        left, right = (np.frombuffer(blob.as_py(), TERM_DTYPE) for blob in blobs)
        candidates = right.take(
            np.searchsorted(right["shingle"], left["shingle"]), mode="clip"
        )
        yield left, np.where(
            candidates["shingle"] == left["shingle"], candidates["weight"], 0
        )


def _uniforms(shingles: np.ndarray, count: int) -> np.ndarray:
    """Generate five uniform values in (0, 1) per sample and shingle, consistent across vectors."""
    hashes = mix64(shingles)
    bits = (hashes.astype(np.uint32) | 1) * _multipliers(count)
    bits ^= bits >> 15
    bits += (hashes >> 32).astype(np.uint32)
    bits *= np.uint32(0x846CA68B)
    # Use the top 23 bits as the mantissa of a float in (1, 2). Setting the low bit excludes 1.
    bits >>= 9
    bits |= np.uint32(0x3F800001)
    return bits.view(np.float32) - np.float32(1)


@cache
def _multipliers(count: int) -> np.ndarray:
    seeds = np.arange(1, 5 * count + 1, dtype=np.uint64)
    return (mix64(seeds).astype(np.uint32) | 1).reshape(5, count, 1)
