"""Store token ids as Parquet list columns, optimized for selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned and
sorted by ``doc_id``. Token ids are dictionary-encoded, which bit-packs them to the width the
vocabulary needs, and the other columns are delta-encoded. Row groups and pages have a configured
size, and page indexes enable data skipping for filters on ``doc_id`` or token position.

``shards`` has one row per range, with the global offset of its first token in the corpus. It is
written last, so a store without it is incomplete. Storing these offsets separately means the
token ids are written only once.
"""

import json
import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from hirelake.functions.logic import any_of, constant_array
from hirelake.llm.arrays import (
    to_list_array,
    from_utf8_buffer,
    segment_offsets,
    flatten_lists,
    chunk_slices,
    segment_sums,
    to_utf8_buffer,
)
from hirelake.llm.documents import text_or_empty
from hirelake.llm.vocabulary import WordCache, split_at_word_ends, word_end_mask
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table

_TOKENS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = "shard int, start bigint, n_tokens bigint"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 6 * 2**20
_TOKENIZER_CALL_BYTES = 2**16
_WORDS_PER_RUN = 64


class TokenStore:
    """Parquet-backed store of tokenized documents under a single directory."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self.tokens_folder = f"{str(base_path).rstrip('/')}/tokens"
        self._shards_folder = f"{str(base_path).rstrip('/')}/shards"

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str | Path,
        eos_id: int,
        *,
        row_group_bytes: int = 32 * 2**20,
        page_bytes: int = 256 * 2**10,
    ) -> "TokenStore":
        """Encode each full text with a ``tokenizers`` model, append ``eos_id``, and write the ids.

        A null or empty text is stored as just the EOS id. Null ``doc_id`` values sort first. Rows
        with duplicate ``doc_id`` values are all kept, ordered by text hash. The directory must not
        already contain a store. Texts are shuffled once; token ids are never shuffled.
        """
        ship_package()
        encoder = self._spark.sparkContext.broadcast(
            _Encoder(Path(tokenizer_file).read_bytes())
        )

        def encode_partition(batches):
            shard_offset = 0
            for batch in batches:
                for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
                    ids, lengths = encoder.value.encode(batch["text"][row_slice])
                    ids = np.insert(ids, segment_offsets(lengths)[1:], eos_id)
                    lengths = lengths + 1
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "shard": batch["shard"][row_slice],
                            "shard_offset": shard_offset
                            + segment_offsets(lengths)[:-1],
                            "n_tokens": lengths.astype(np.int64),
                            "token_ids": to_list_array(ids, lengths),
                        }
                    )
                    shard_offset += len(ids)

        sorted_df = _to_sorted_shards(documents)
        writer = sorted_df.mapInArrow(encode_partition, _TOKENS_SCHEMA).write.options(
            **{
                "compression": "zstd",
                "parquet.writer.version": "v2",
                "parquet.enable.dictionary": "false",
                "parquet.enable.dictionary#token_ids.list.element": "true",
                "parquet.dictionary.page.size": 4 * 2**20,
                "parquet.block.size": row_group_bytes,
                "parquet.page.size": page_bytes,
                "parquet.page.size.row.check.min": 4,
            }
        )
        with _limit_arrow_batch_size(self._spark):
            writer.parquet(self.tokens_folder)

        shards, start = [], 0
        for shard, n_tokens in sorted(
            self._tokens().groupBy("shard").sum("n_tokens").collect()
        ):
            shards.append((shard, start, n_tokens))
            start += n_tokens
        literal_table(self._spark, shards, _SHARDS_SCHEMA).coalesce(1).write.parquet(
            self._shards_folder
        )
        return self

    def read(self) -> DataFrame:
        """Return ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids`` per document.

        Filters on ``doc_id`` are pushed down to the page indexes, and ``token_ids`` is read only
        if selected.
        """
        return self._with_start(self._tokens())

    def inventory(self) -> DataFrame:
        """Like ``read``, but replace ``token_ids`` with ``ids_crc32``. Eagerly scans all token ids."""
        checksums_df = (
            self.read()
            .withColumn("ids_crc32", ids_checksum("token_ids"))
            .drop("token_ids")
        )
        with _limit_arrow_batch_size(self._spark):
            return materialize(checksums_df, "inventory")

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Like ``read``, but return only documents overlapping the token range [start, stop).

        Token ids are sliced to that range. The first page is located using the metadata columns,
        so only the token id pages that overlap the range are read.
        """
        overlapping_shards = [
            row for row in self._shards if start - row.n_tokens < row.start < stop
        ]
        offset = col("shard_offset")

        def find_doc_offset(shard: int, position: int) -> int:
            preceding_df = self._tokens().filter(
                (col("shard") == shard) & (offset <= position)
            )
            return preceding_df.agg(F.max(offset)).first()[0] if position > 0 else 0

        overlaps_span = any_of(
            (col("shard") == row.shard)
            & offset.between(
                find_doc_offset(row.shard, start - row.start), stop - row.start - 1
            )
            for row in overlapping_shards
            if start < stop
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return self._with_start(self._tokens().filter(overlaps_span)).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self._spark.read.schema(_TOKENS_SCHEMA).parquet(self.tokens_folder)

    @cached_property
    def _shards(self) -> list:
        return sorted(
            self._spark.read.schema(_SHARDS_SCHEMA)
            .parquet(self._shards_folder)
            .collect()
        )

    def _with_start(self, tokens_df: DataFrame) -> DataFrame:
        start_by_shard = {row.shard: row.start for row in self._shards}
        starts = [
            start_by_shard.get(shard, 0)
            for shard in range(max(start_by_shard, default=0) + 1)
        ]
        start = get(constant_array(starts, "bigint"), col("shard")) + col(
            "shard_offset"
        )
        return tokens_df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def ids_checksum(token_ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a list of token ids, encoded as little-endian int32 values."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids, lengths = flatten_lists(id_lists)
        ids_per_row = np.split(
            ids.astype("<i4", copy=False), segment_offsets(lengths)[1:]
        )[:-1]
        return pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return checksum(token_ids)


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size to limit memory use.

    Rows are large, and each batch is copied several times during transfer to Python.
    """
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def _to_sorted_shards(documents: DataFrame) -> DataFrame:
    """Range-partition the documents into sorted shards.

    The input partition id is the last sort key, so even heavily duplicated rows can be split
    across shards.
    """
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = documents.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", "text", spark_partition_id().alias("shard"))


class _Encoder:
    """A ``tokenizers`` wrapper that caches per-word encodings when that yields identical ids."""

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        self._by_word = _splits_at_word_boundaries(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self._by_word:
            return flatten_lists(self._encode_each(texts))
        words, word_counts = split_at_word_ends(texts)
        ids, lengths = flatten_lists(self._memo(words))
        return ids, segment_sums(lengths, word_counts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode concatenated runs of words, then split the token ids back out per word.

        This amortizes the tokenizer's call overhead, which exceeds the cost of encoding one word.
        """
        data, word_offsets = to_utf8_buffer(words)
        is_run_boundary = ~word_end_mask(data)[word_offsets]
        is_run_boundary[::_WORDS_PER_RUN] = True
        ids = self._encode_each(
            from_utf8_buffer(data, word_offsets[is_run_boundary])
        ).flatten()
        token_offsets = segment_offsets(self._token_bytes[ids.to_numpy()])
        return to_list_array(ids, np.diff(np.searchsorted(token_offsets, word_offsets)))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_chunks = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in chunk_slices(texts, _TOKENIZER_CALL_BYTES):
            text_chunk = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_chunk, add_special_tokens=False
            )
            id_chunks.append(
                pa.array([encoding.ids for encoding in encodings], id_chunks[0].type)
            )
        return pa.concat_arrays(id_chunks)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id.

        A byte-level vocabulary represents each byte as one character, except in added tokens.
        """
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task gets one core, so disable the tokenizer's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _splits_at_word_boundaries(config: dict) -> bool:
    """Return True if no token can span a word boundary, as in plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or set(" \n,.") & set(token["content"])
            for token in config["added_tokens"]
        )
    )
