"""Compute TF-IDF weights of word shingles from corpus-wide document frequencies.

Texts are processed in blocks. Each block pre-aggregates its shingle counts and partitions them by
hash range, so even a shingle found in a third of all texts costs only one entry per block. Each
range sums the counts and returns IDFs only for shingles that occur in multiple texts. Each block
then computes weights from its inverted index (the ``is_ledger`` row), which holds the term
frequencies per text. The texts are read once and never shuffled; the shuffle carries about ten
bytes per shingle, packed into arrays.
"""

import io
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import (
    to_binary_array,
    segment_ids,
    segment_positions,
    chunk_slices,
    run_start_mask,
    segment_sums,
    to_utf8_buffer,
)
from hirelake.llm.shingles import compute_shingles
from hirelake.session import get_shuffle_partitions
from hirelake.shipping import ship_package

# One sparse vector entry. Weights are integers, so their sums do not depend on summation order.
TERM_DTYPE = np.dtype([("shingle", "<u8"), ("weight", "<u2")])
WEIGHT_SCALE = 1024

_BLOCK_BYTES = 8 * 2**20
_RANGE_BYTES = 8 * 2**20
_HASHING_BYTES = 2**18
# The low six hash bytes identify a shingle within its hash range and between any two texts.
_SHINGLE_HASH_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_IDF_DTYPE = np.dtype(
    [("shingle", _SHINGLE_HASH_DTYPE), ("place", "<u4"), ("idf", "<f4")]
)
_MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int64(), "block": pa.int64(), "first": pa.int64()}
    | {"body": pa.binary(), "counts": pa.binary()}
)
_IDF_SCHEMA = pa.schema(
    {"block": pa.int64(), "is_ledger": pa.bool_(), "body": pa.binary()}
)


def shared_shingle_vectors(
    texts: DataFrame,
    text_count: int,
    text_bytes: int,
    width: int,
    min_shared_ratio: float,
    bucket_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute TF-IDF vectors for distinct ``digest`` and ``text`` rows of known count and total size.

    A shingle of ``width`` lower-cased words has weight (1 + ln tf) * (1 + ln(N / df) / ln N). This
    IDF stays between 1 and 2 at any corpus size. An unbounded IDF would let the few words that
    differ within a very large near-duplicate cluster outweigh everything its members share.

    Returns ``digest``, the ``total`` weight, the weight ``shared`` with any other text, the
    ``vector`` of those shared shingles as sorted ``TERM_DTYPE`` entries, and the ``buckets`` of that
    vector; computing them here avoids a second Python process per task. Texts that share less than
    ``min_shared_ratio`` of their weight are dropped, since their shared ratio is an upper bound on
    their similarity to any other text.
    """
    ship_package()
    ranges = max(
        math.ceil(text_bytes / _RANGE_BYTES),
        8 * get_shuffle_partitions(texts.sparkSession),
    )
    # Sort so that a retried task rebuilds the same blocks that existing IDF entries refer to.
    rows = texts.sortWithinPartitions("digest").withColumn(
        "row", monotonically_increasing_id()
    )
    messages = rows.mapInArrow(
        partial(_count_shingles_in_blocks, width=width, ranges=ranges),
        from_arrow_schema(_MESSAGE_SCHEMA),
    )

    def compute_idf(group: pa.Table) -> pa.Table:
        return _compute_range_idf(group, text_count)

    def compute_vectors(group: pa.Table) -> pa.Table:
        vectors = _compute_block_weights(group, min_shared_ratio)
        buckets = [
            bucket_fn(np.frombuffer(blob.as_py(), TERM_DTYPE))
            for blob in vectors["vector"]
        ]
        return vectors.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))

    idf_rows = messages.groupBy("to").applyInArrow(
        compute_idf, from_arrow_schema(_IDF_SCHEMA)
    )
    schema = "digest binary, total bigint, shared bigint, vector binary, buckets array<bigint>"
    return idf_rows.groupBy("block").applyInArrow(compute_vectors, schema)


def _count_shingles_in_blocks(
    batches: Iterator[pa.RecordBatch], width: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"], _BLOCK_BYTES):
            yield from _count_block_shingles(batch[rows], width, ranges)


def _count_block_shingles(
    block: pa.RecordBatch, width: int, ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per hash range, then the inverted index under a unique negative key."""
    block_id = block["row"][0].as_py()
    texts = block["text"]
    chunks = [
        compute_shingles(texts[rows], width)
        for rows in chunk_slices(texts, _HASHING_BYTES)
    ]
    hashes, sizes = map(np.concatenate, zip(*chunks))
    order = np.argsort(hashes)
    hashes = hashes[order]
    is_run_start = run_start_mask(hashes)
    postings = (np.cumsum(is_run_start) - 1) << 32 | segment_ids(sizes)[order]
    postings, term_freqs = np.unique(postings, return_counts=True)
    hashes = hashes[is_run_start]
    counts = np.bincount(postings >> 32).astype("<u4")

    range_ids = ((hashes >> 32) * np.uint64(ranges) >> 32).view(np.int64)
    range_starts = np.flatnonzero(run_start_mask(range_ids))
    lengths = np.diff(range_starts, append=len(range_ids))
    short_hashes = np.empty(len(hashes), _SHINGLE_HASH_DTYPE)
    short_hashes["low"], short_hashes["high"] = hashes, hashes >> 32
    headers = [
        range_ids[range_starts],
        np.full(len(range_starts), block_id),
        range_starts,
    ]
    yield pa.record_batch(
        [
            *headers,
            to_binary_array(short_hashes, lengths),
            to_binary_array(counts, lengths),
        ],
        _MESSAGE_SCHEMA,
    )

    digests = to_utf8_buffer(block["digest"])[0].reshape(len(block), -1)
    index = _pack(
        digests=digests, counts=counts, owners=postings & 2**32 - 1, repeats=term_freqs
    )
    yield pa.record_batch(
        [[-1 - block_id], [block_id], [0], [index], [b""]], _MESSAGE_SCHEMA
    )


def _compute_range_idf(messages: pa.Table, text_count: int) -> pa.Table:
    """Return per-block IDFs of shingles found in multiple texts. Index rows are passed through."""
    if messages["to"][0].as_py() < 0:
        return pa.table([messages["block"], [True], messages["body"]], _IDF_SCHEMA)
    body, offsets = to_utf8_buffer(messages["body"].combine_chunks())
    short_hashes = body.view(_SHINGLE_HASH_DTYPE)
    sizes = np.diff(offsets) // _SHINGLE_HASH_DTYPE.itemsize
    counts = to_utf8_buffer(messages["counts"].combine_chunks())[0].view("<u4")
    shingle_ids = np.unique(_hashes_to_uint64(short_hashes), return_inverse=True)[1]
    doc_freqs = np.bincount(shingle_ids, counts)[shingle_ids]
    is_shared = doc_freqs > 1

    idf_entries = np.empty(is_shared.sum(), _IDF_DTYPE)
    idf_entries["shingle"] = short_hashes[is_shared]
    idf_entries["place"] = segment_positions(sizes, messages["first"].to_numpy())[
        is_shared
    ]
    idf_entries["idf"] = 2 - np.log(doc_freqs[is_shared]) / math.log(max(text_count, 2))
    lengths = segment_sums(is_shared, sizes)
    columns = [
        messages["block"],
        np.zeros(len(sizes), bool),
        to_binary_array(idf_entries, lengths),
    ]
    return pa.table(columns, _IDF_SCHEMA).filter(lengths > 0)


def _compute_block_weights(group: pa.Table, min_shared_ratio: float) -> pa.Table:
    bodies = group["body"]
    is_index = group["is_ledger"]
    index = _unpack(bodies.filter(is_index)[0].as_py())
    idf_entries = to_utf8_buffer(bodies.filter(pc.invert(is_index)).combine_chunks())[
        0
    ].view(_IDF_DTYPE)
    digests = index["digests"]
    text_ids = index["owners"]

    entry_by_shingle = np.full(len(index["counts"]), -1)
    entry_by_shingle[idf_entries["place"]] = np.arange(len(idf_entries))
    entry_ids = np.repeat(entry_by_shingle, index["counts"])
    is_shared = entry_ids >= 0
    idf = np.append(idf_entries["idf"], 2.0)[entry_ids]
    weights = np.rint(
        WEIGHT_SCALE * idf * (1 + np.log(index["repeats"], dtype=np.float64))
    )
    total = np.bincount(text_ids, weights, len(digests)).astype(np.int64)
    shared = np.bincount(text_ids[is_shared], weights[is_shared], len(digests)).astype(
        np.int64
    )
    is_candidate = (shared > 0) & (shared / np.maximum(total, 1) >= min_shared_ratio)

    posting_ids = np.flatnonzero(is_shared & is_candidate[text_ids])
    terms = np.empty(len(posting_ids), TERM_DTYPE)
    terms["shingle"], terms["weight"] = (
        _hashes_to_uint64(idf_entries["shingle"])[entry_ids[posting_ids]],
        weights[posting_ids],
    )
    terms = terms[np.lexsort((terms["shingle"], text_ids[posting_ids]))]
    return pa.table(
        {
            "digest": pa.array(map(bytes, digests[is_candidate]), pa.binary()),
            "total": total[is_candidate],
            "shared": shared[is_candidate],
            "vector": to_binary_array(
                terms,
                np.bincount(text_ids[posting_ids], minlength=len(digests))[
                    is_candidate
                ],
            ),
        }
    )


def _hashes_to_uint64(short_hashes: np.ndarray) -> np.ndarray:
    return short_hashes["high"].astype(np.uint64) << 32 | short_hashes["low"]


def _pack(**arrays: np.ndarray) -> bytes:
    """Downcast non-negative integer arrays to their smallest dtypes, then serialize and compress."""
    downcast = {
        name: values.astype(np.min_scalar_type(values.max(initial=0)))
        for name, values in arrays.items()
    }
    np.savez(buffer := io.BytesIO(), **downcast)
    return zstandard.compress(buffer.getvalue(), 1)


def _unpack(packed: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(zstandard.decompress(packed))))
