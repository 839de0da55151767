"""Stateful deduplication and incremental table writes for streaming jobs."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, xxhash64

from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot, Transaction

PART_ROWS_SETTING = "spark.hirelake.partRows"
DEFAULT_PART_ROWS = 1_000_000

# Number of small parts in a table that triggers compaction.
_FAN_IN = 16


def deduplicate_stream(stream: DataFrame, least_of: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row of a stream once, in the batch in which it first arrives.

    Rows that differ only in the ``least_of`` columns are duplicates; those columns take their
    minimum values in that batch. A streaming ``dropDuplicates`` sends all duplicates of a row to one
    task, whereas an aggregation combines them before the shuffle. Requires the update output mode.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    timestamped = stream.withColumn("_batch", current_timestamp())
    is_new = F.min("_batch") == F.max("_batch")
    grouped = timestamped.groupBy(
        *[column for column in stream.columns if column not in least_of]
    )
    aggregated = grouped.agg(
        is_new.alias("_new"), *[F.min(name).alias(name) for name in least_of]
    )
    return aggregated.filter("_new").select(*stream.columns)


def prededuplicate_by_key(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each key's last row by ``order`` per Arrow batch, so hot keys shuffle fewer rows."""

    def keep_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = pc.sort_indices(
                batch, [(column, "ascending") for column in order]
            )
            indexed_keys = pa.table(batch.select(keys).take(indices)).append_column(
                "_place", indices
            )
            last_per_key = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "last")]
            )
            yield batch.take(last_per_key["_place_last"].combine_chunks())

    return stream.mapInArrow(keep_last, stream.schema)


def append_batch(
    txn: Transaction, name: str, batch: DataFrame, fan_in: int = _FAN_IN
) -> DataFrame:
    """Write a batch to an append-only table, and return the batch as it was stored.

    Every ``fan_in`` parts of the same tier are compacted into one, so the number of parts grows
    logarithmically with the number of batches.
    """
    appended = txn.append(name, batch)
    counter_key = f"batches_in_{name}"
    batch_count = txn.notes[counter_key] = txn.notes.get(counter_key, 0) + 1
    while batch_count % fan_in == 0:
        txn.compact(name, fan_in)
        batch_count //= fan_in
    return appended


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write warehouse table in which any reader sees one row per key after every batch.

    ``merge`` reduces rows to one per key, and must give the same result if run on subsets first.
    ``place`` is the clustering key: a non-null number that is equal for rows with the same key.
    Each file covers a range of its values, and a batch reads and rewrites only the files whose
    range it falls into. IDs and timestamps increase as data arrives, so those are mostly the newest.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    place: Column

    def upsert(self, txn: Transaction, batch: DataFrame) -> DataFrame:
        """Upsert a batch and return the contents of the files written.

        The result includes every row that shares a clustering key value with the batch.
        """
        rows_per_part = int(
            txn.spark.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS))
        )
        cluster_key = self.place.cast("double")
        batch = materialize(self.merge(batch), "batch")
        ranges = txn.notes.setdefault(f"ranges_of_{self.name}", {})
        skipped_parts = ranges.keys() - _find_affected_parts(
            ranges, batch.select(cluster_key.alias("place"))
        )
        small_parts = {
            part
            for part, (*_, row_count) in ranges.items()
            if 2 * row_count < rows_per_part
        }
        if len(small_parts) >= _FAN_IN:
            skipped_parts -= small_parts
        affected_parts = [
            part for part in txn.parts(self.name) if part not in skipped_parts
        ]

        total_rows = batch.count() + sum(
            ranges.pop(part)[2] for part in affected_parts if part in ranges
        )
        merged = (
            self.merge(txn.read(self.name, affected_parts).unionByName(batch))
            if affected_parts
            else batch
        )
        # The hash lets rows with a skewed clustering key value spread across several files.
        partitioned = merged.repartitionByRange(
            total_rows // rows_per_part + 1, cluster_key, xxhash64(*merged.columns)
        )
        new_parts = txn.rewrite(
            self.name, affected_parts, partitioned.sortWithinPartitions(cluster_key)
        )

        written = txn.read(self.name, new_parts)
        grouped_by_file = written.groupBy("_metadata.file_name")
        file_stats = grouped_by_file.agg(
            F.min(cluster_key), F.max(cluster_key), count("*")
        )
        part_by_file = {part.rpartition("/")[2]: part for part in new_parts}
        ranges |= {part_by_file[file]: stats for file, *stats in file_stats.collect()}
        return written

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


def _find_affected_parts(
    ranges: Mapping[str, Sequence[float]], cluster_keys: DataFrame
) -> set[str]:
    """Return the parts whose range contains any of the clustering key values.

    Only one value between each pair of adjacent bounds is collected to the driver.
    """
    if not ranges:
        return set()
    bounds = {low for low, *_ in ranges.values()}
    bounds |= {math.nextafter(high, math.inf) for _, high, _ in ranges.values()}
    splits = [-math.inf, *sorted(bounds), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="zone").transform(
        cluster_keys
    )
    bucket_minimums = sorted(
        minimum for _, minimum in bucketed.groupBy("zone").min("place").collect()
    )
    return {
        part
        for part, (low, high, _) in ranges.items()
        if bisect_left(bucket_minimums, low) < bisect_right(bucket_minimums, high)
    }
