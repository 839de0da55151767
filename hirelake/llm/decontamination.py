"""Detect benchmark contamination in documents with MinHash containment search.

MinHash estimates Jaccard similarity, which is a poor signal for a short item in a long text. As in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, VLDB 2016), items are therefore partitioned by size,
and each partition converts the containment threshold into its own Jaccard threshold. Documents are
probed with overlapping windows of twice the partition's size that cover the full text, so recall is
independent of document length. Each candidate is then verified against the whole document.

An item no longer than one shingle becomes a single shingle of its own width and is matched exactly.
"""

import math
import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hirelake.llm.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    chunk_slices,
    segment_sums,
    mix64,
)
from hirelake.llm.documents import text_digest, text_or_empty, nest_row
from hirelake.llm.shingles import UNSPACED_SCRIPTS, tokenize_words
from hirelake.operators.joins import lookup
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize

_MIN_PARTITION_SHINGLES = 8
_CHUNK_BYTES = 2**18
_SHINGLES_PER_BATCH = 2**16
_FILTER_BITS = 24
# Index overhead per item, excluding its text. Counts toward the block size.
_ITEM_BYTES = 1500
_HITS_SCHEMA = "doc_id bigint, digest binary, item_id bigint, containment double"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    threshold: float = 0.5,
    shingle_words: int = 5,
    min_letters: int = 10,
    miss_chance: float = 1e-4,
    block_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Find document-item pairs with at least ``threshold`` of the item's shingles in the document.

    Returns distinct rows of ``doc_id``, the text ``digest``, ``item_id`` and the exact
    ``containment``. Case, punctuation and spacing are ignored. The false negative probability is at
    most ``miss_chance`` for a passage right at the threshold, and about its square for a full item.

    Null and empty texts on either side never match. Null ids are passed through.

    In scripts without spaces, each character counts as a word, and items written mostly in such a
    script use twice the shingle width. An item with fewer than ``shingle_words`` words matches
    wherever it appears in full, unless it also has fewer than ``min_letters`` letters and digits.
    It is then treated as a stock phrase and only matches documents with exactly those words; a
    warning reports the count. Set ``min_letters=0`` to search for every item inside documents.

    The benchmark (``item_id``, ``text``) is indexed and broadcast in blocks with a measured size of
    at most ``block_bytes``, or a single item. Each block costs one scan; texts are not shuffled.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ship_package()
    texts = documents.select(
        col("doc_id").cast("bigint"), text_digest().alias("digest"), "text"
    )

    def find_block_hits(items: pa.Table) -> DataFrame:
        index = _ItemIndex(items, threshold, shingle_words, min_letters, miss_chance)
        if index.stock_phrases:
            warnings.warn(
                f"{index.stock_phrases} of {len(items)} benchmark items in a block are shorter "
                f"than min_letters={min_letters} and match only whole documents"
            )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
                    yield broadcast_index.value.search(batch[row_slice])

        hits = materialize(
            texts.mapInArrow(search, _HITS_SCHEMA).distinct(), "contamination"
        )
        broadcast_index.unpersist()
        return hits

    return reduce(
        DataFrame.union,
        map(find_block_hits, _iter_benchmark_blocks(benchmark, block_bytes)),
    )


def contamination_report(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``containment`` per input row."""
    keys = ["doc_id", "digest"]
    stats = hits.groupBy(*keys).agg(
        count("*").alias("items"), F.max("containment").alias("most")
    )
    rows = documents.select("doc_id", text_digest().alias("digest"))
    return lookup(
        rows, materialize(stats, "contamination"), keys, "left", null_safe=True
    ).select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        coalesce("most", lit(0.0)).alias("containment"),
    )


def drop_contaminated(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Drop rows whose text was flagged by ``find_contamination``, leaving the rest unchanged."""
    digests = materialize(hits.select("digest").distinct(), "contamination")
    rows = nest_row(documents, digest=text_digest())
    return lookup(rows, digests, "digest", "left_anti").select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into as many blocks as needed, yielding at least one."""
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    items, num_blocks = items.distinct(), 1
    while True:
        block_col = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        size = F.sum(octet_length("text") + _ITEM_BYTES)
        block_stats = items.groupBy(block_col).agg(size, count("*")).collect()
        if all(
            size <= block_bytes or num_items == 1 for _, size, num_items in block_stats
        ):
            break
        num_blocks *= 2
    for block_id in sorted(row[0] for row in block_stats) or [0]:
        yield items.filter(block_col == block_id).toArrow()


class _ItemIndex:
    """Shingle index for one block of items, partitioned by shingle width and item size."""

    def __init__(
        self,
        items: pa.Table,
        threshold: float,
        width: int,
        min_letters: int,
        miss_chance: float,
    ):
        self._ids = items["item_id"]
        self._threshold = threshold
        texts = items["text"].combine_chunks()
        words = tokenize_words(texts)
        letter_counts, unspaced_counts = (
            pc.count_substring_regex(texts, pattern).to_numpy()
            for pattern in (r"[\pL\pM\pN]", UNSPACED_SCRIPTS)
        )
        full_widths = np.where(2 * unspaced_counts > words.per_text, 2 * width, width)
        is_stock = (
            (words.per_text > 0)
            & (words.per_text < width)
            & (letter_counts < min_letters)
        )
        # An item shorter than the shingle width is padded like a document with only those words.
        widths = np.where(is_stock, width, np.minimum(words.per_text, full_widths))
        self.stock_phrases = int(is_stock.sum())

        shingle_sets = [np.empty(0, np.uint64)] * len(items)
        self._partitions: dict[int, list[_MinHashPartition | _SingleShingleIndex]] = {}
        for shingle_width in np.unique(widths[widths > 0]).tolist():
            shingles, lengths = words.shingles(shingle_width)
            offsets, by_limit = segment_offsets(lengths), {}
            for item in np.flatnonzero(widths == shingle_width).tolist():
                shingle_sets[item] = np.unique(
                    shingles[offsets[item] : offsets[item + 1]]
                )
                limit = 2 ** math.ceil(
                    math.log2(max(lengths[item], _MIN_PARTITION_SHINGLES))
                )
                by_limit.setdefault(limit if lengths[item] > 1 else 1, {})[item] = (
                    shingle_sets[item]
                )
            self._partitions[shingle_width] = [
                (
                    _MinHashPartition(limit, group, threshold, miss_chance)
                    if limit > 1
                    else _SingleShingleIndex(group)
                )
                for limit, group in by_limit.items()
            ]
        self._shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
        self._sizes = np.array([len(s) for s in shingle_sets], np.int64)
        self._starts = segment_offsets(self._sizes)

    def search(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        rows, items, hit_scores = [], [], []
        for row, candidates, shingles in self._candidates(documents["text"]):
            scores = self._containment(candidates, shingles)
            is_hit = scores >= self._threshold
            rows += [row] * is_hit.sum()
            items += candidates[is_hit].tolist()
            hit_scores += scores[is_hit].tolist()
        hits = documents.drop_columns("text").take(pa.array(rows, pa.int64()))
        ids = self._ids.take(pa.array(items, pa.int64())).combine_chunks()
        containment = pa.array(hit_scores, pa.float64())
        return hits.append_column("item_id", ids).append_column(
            "containment", containment
        )

    def _candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (document index, candidate items, document shingles at those items' width)."""
        words = tokenize_words(texts)
        for width, partitions in self._partitions.items():
            shingles, lengths = words.shingles(width)
            offsets = segment_offsets(lengths)
            for partition in partitions:
                for row, items in partition.candidates(shingles, lengths):
                    yield row, items, shingles[offsets[row] : offsets[row + 1]]

    def _containment(self, items: np.ndarray, doc_shingles: np.ndarray) -> np.ndarray:
        sizes = self._sizes[items]
        doc_shingles = np.sort(doc_shingles)
        probes = self._shingles[segment_positions(sizes, self._starts[items])]
        is_match = (
            doc_shingles.take(np.searchsorted(doc_shingles, probes), mode="clip")
            == probes
        )
        return segment_sums(is_match, sizes) / sizes


class _SingleShingleIndex:
    """Exact-match index for single-shingle items, keyed by shingle."""

    def __init__(self, shingle_sets: dict[int, np.ndarray]):
        keys = np.concatenate(list(shingle_sets.values()))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.array(list(shingle_sets))[order]

    def candidates(
        self, shingles: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, items whose shingle occurs in that document)."""
        is_match = (
            self._keys.take(np.searchsorted(self._keys, shingles), mode="clip")
            == shingles
        )
        offsets = segment_offsets(lengths)
        for row in np.flatnonzero(segment_sums(is_match, lengths)).tolist():
            doc_slice = slice(offsets[row], offsets[row + 1])
            keys = np.unique(shingles[doc_slice][is_match[doc_slice]])
            starts, ends = (
                self._keys.searchsorted(keys, side) for side in ("left", "right")
            )
            yield row, self._items[segment_positions(ends - starts, starts)]


class _MinHashPartition:
    """MinHash LSH index for items with more than ``limit / 2`` and at most ``limit`` shingles.

    Each band is a single MinHash value: the Jaccard thresholds are near 0.1, where two rows per
    band would need about twenty times as many hashes for the same recall.
    """

    def __init__(
        self,
        limit: int,
        shingle_sets: dict[int, np.ndarray],
        threshold: float,
        miss_chance: float,
    ):
        min_size = min(map(len, shingle_sets.values()))
        self._limit = limit
        self._least_overlap = max(1, math.floor(threshold * min_size))
        min_jaccard = threshold * min_size / (2 * limit + (1 - threshold) * min_size)
        bands = np.arange(math.ceil(math.log(miss_chance) / math.log(1 - min_jaccard)))
        # An odd multiplier permutes the 32-bit integers.
        self._multipliers = mix64(bands.astype(np.uint64) + 1).astype(np.uint32) | 1
        signatures = np.stack(
            [
                np.outer(s.astype(np.uint32), self._multipliers).min(axis=0)
                for s in shingle_sets.values()
            ]
        )
        keys = (bands << 32 | signatures).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.array(list(shingle_sets))[order // len(bands)]
        self._filter_mask = np.uint32(
            2 ** min(len(keys).bit_length() + 6, _FILTER_BITS) - 1
        )
        self._filter = np.zeros(self._filter_mask + 1, bool)
        self._filter[signatures & self._filter_mask] = True

    def candidates(
        self, shingles: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, items that share a band with any window of that document)."""
        matched_keys: dict[int, set[int]] = {}
        for doc_indices, signatures in self._window_minima(
            shingles.astype(np.uint32), lengths
        ):
            filter_hits = np.flatnonzero(
                self._filter.take(signatures & self._filter_mask)
            )
            band, window = np.divmod(filter_hits, len(doc_indices))
            probes = band << 32 | signatures[band, window]
            is_match = (
                self._keys.take(np.searchsorted(self._keys, probes), mode="clip")
                == probes
            )
            for row, key in zip(
                doc_indices[window[is_match]].tolist(), probes[is_match].tolist()
            ):
                matched_keys.setdefault(row, set()).add(key)
        for row, keys in matched_keys.items():
            starts, ends = (
                self._keys.searchsorted(list(keys), side) for side in ("left", "right")
            )
            yield row, np.unique(self._items[segment_positions(ends - starts, starts)])

    def _window_minima(
        self, shingles: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document indices and MinHash signatures, one column per window.

        Documents are split into chunks of ``limit`` shingles, and a window spans two consecutive
        chunks, so any passage the length of an item falls within a single window.
        """
        chunk_counts = np.where(
            lengths >= self._least_overlap, -(-lengths // self._limit), 0
        )
        doc_indices = segment_ids(chunk_counts)
        offsets = segment_offsets(lengths)
        starts = offsets[doc_indices] + segment_positions(chunk_counts) * self._limit
        doc_ends = offsets[doc_indices + 1] - 1
        has_next = np.diff(doc_indices, append=-1) == 0
        batch_size = max(1, _SHINGLES_PER_BATCH // self._limit)
        for i in range(0, len(doc_indices), batch_size):
            batch = slice(i, i + batch_size)
            extended = slice(i, i + batch_size + 1)
            positions = np.minimum(
                starts[extended] + np.arange(self._limit)[:, None], doc_ends[extended]
            )
            values = shingles[positions]
            signatures = np.stack(
                [(values * factor).min(axis=0) for factor in self._multipliers]
            )
            next_chunks = np.arange(len(doc_indices[batch])) + has_next[batch]
            yield doc_indices[batch], np.minimum(
                signatures[:, : len(next_chunks)], signatures.take(next_chunks, axis=1)
            )
