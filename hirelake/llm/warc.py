"""Spark data source for WARC archives: ``spark.read.format("warc")`` and ``write.format("warc")``.

Reading: files are bin-packed into partitions by size. Filters on header columns are pushed down
and evaluated before a record's content block is read. Blocks are not decoded at all if the read
schema has neither ``payload`` nor ``http_head``. Any other header can be added to the schema as a
string column, also with pushdown: a hyphenated column name, such as ``WARC-IP-Address``, is treated
as a case-insensitive header name. Missing headers are null.
Spark 4.1 reuses the filters last pushed into a Python source for every DataFrame derived from the
same ``load``, silently returning incorrect rows. Load once per query, or use ``read_warc``.

Writing: each task writes hidden staging files, and only those from committed attempts are renamed
to their final names, so failed or retried tasks add no partial or duplicate records. Any subset of
the columns is accepted. A null payload is written as empty, and null required headers get defaults.

Files are accessed through Arrow file systems: local or mounted directories, HDFS, S3 and GCS.
"""

import operator
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records,
    sha1_label,
    split_http,
)
from hirelake.shipping import ship_package
from hirelake.sources.filesystem import Location

# Maps column names to text headers. ``headers`` holds all headers, keyed by lowercase name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"content_length": pa.int64(), "headers": pa.map_(pa.string(), pa.string())}
    | {"http_head": pa.binary(), "payload": pa.binary(), "file": pa.string()}
)

_PARTITION_BYTES = 128 * 2**20
_BATCH_BYTES, _BATCH_ROWS = 8 * 2**20, 4096
_BLOCK_COLUMNS = {"http_head", "payload"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable Python data source filter pushdown in the session."""
    ship_package()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python sources through the thread's active session, which new threads lack.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = RECORD_SCHEMA.names,
    where: Column | str = "true",
) -> DataFrame:
    """Read ``columns`` from a WARC file, or from a directory's ``*.warc`` and ``*.warc.gz`` files.

    The ``where`` predicate is pushed down. Later filters are not, so the result is safe to reuse.
    """
    register_warc(spark)
    schema = from_arrow_schema(_schema_for_columns(columns))
    reader = spark.read.format("warc").schema(schema)
    min_partitions = spark.sparkContext.defaultParallelism
    records_df = reader.load(
        Location(spark, path).uri, minPartitions=min_partitions
    ).filter(where)
    # Pushdown barrier: always true, but the optimizer cannot push other filters past it.
    return records_df.filter(spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, **options) -> None:
    """Append records with any subset of the ``RECORD_SCHEMA`` columns to a WARC directory."""
    register_warc(records.sparkSession)
    uri = Location(records.sparkSession, output_dir).uri
    records.write.format("warc").mode("append").save(uri, **options)


class WarcSource(datasource.DataSource):
    """Data source for the ``warc`` format.

    Read options: ``maxPartitionBytes`` and ``minPartitions``. Files are never split.
    Write options: ``maxFileBytes`` and ``compression`` (``gzip`` or ``none``).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(RECORD_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(self.options)


@dataclass
class _FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], columns: Sequence[str]):
        self._uri = options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", _PARTITION_BYTES))
        self._least_partitions = int(options.get("minPartitions", 1))
        self._schema = _schema_for_columns(columns)
        self._filters: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _filter_to_predicate(condition)
        ]
        return [
            condition for condition in filters if not _filter_to_predicate(condition)
        ]

    def partitions(self) -> list[_FilePartition]:
        filesystem, path = _resolve_filesystem(self._uri)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file for file in entries if file.is_file and _is_archive(file.base_name)
            ]
        max_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._least_partitions,
        )
        partitions = [_FilePartition([])]
        current_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > max_bytes:
                partitions.append(_FilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._records(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(self, path: str) -> Iterator[dict]:
        predicates = [_filter_to_predicate(condition) for condition in self._filters]
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        header_names = {
            column: name
            for column in self._schema.names
            if (name := _header_for_column(column))
        }
        with _resolve_filesystem(self._uri)[0].open_input_file(path) as file:
            try:
                for headers, read_block in read_records(file):
                    row = {
                        column: headers.get(name)
                        for column, name in header_names.items()
                    }
                    row |= {
                        "content_length": int(headers["content-length"]),
                        "file": path,
                    }
                    if all(predicate(row) for predicate in predicates):
                        if needs_block:
                            row["http_head"], row["payload"] = split_http(
                                headers, read_block()
                            )
                        yield row | {"headers": headers}
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{path}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self._uri = options["path"]
        self._file_bytes = int(options.get("maxFileBytes", _PARTITION_BYTES))
        self._level = {"gzip": 4, "none": None}[options.get("compression", "gzip")]
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FilePartition:
        filesystem, output_dir = _resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in _iter_rows(batch))
        filenames = []
        for first_record in records:
            filenames.append(
                f"{uuid.uuid4().hex}.warc{'' if self._level is None else '.gz'}"
            )
            staging_path = f"{output_dir}/.{filenames[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _FilePartition(filenames)

    def commit(self, messages: list[_FilePartition]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._uri)
        filesystem.create_dir(output_dir)
        for message in messages:
            for filename in message.paths:
                filesystem.move(f"{output_dir}/.{filename}", f"{output_dir}/{filename}")

    def _encode(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        http_head = row.get("http_head")
        record_type = row.get("record_type") or (
            "resource" if http_head is None else "response"
        )
        http_content_type = f"application/http; msgtype={'request' if record_type == 'request' else 'response'}"
        header_values = {
            "record_type": record_type,
            "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
            "date": self._now,
            "content_type": (
                "application/octet-stream" if http_head is None else http_content_type
            ),
        }
        if (
            record_type in ("response", "resource")
            and row.get("payload_digest") is None
        ):
            header_values["payload_digest"] = sha1_label(payload)
        header_values |= {
            key: row[key] for key in HEADER_COLUMNS if row.get(key) is not None
        }
        headers = {HEADER_COLUMNS[key]: value for key, value in header_values.items()}
        reserved_headers = {"content-length", *map(str.lower, headers)}
        for name, value in row.get("headers") or ():
            if value is not None and name.lower() not in reserved_headers:
                headers[name] = value
        block = payload if http_head is None else http_head + b"\r\n\r\n" + payload
        return encode_record(headers, block, self._level)


def _header_for_column(column: str) -> str | None:
    """Return the lowercase name of the text header a column maps to, or None if there is none."""
    name = HEADER_COLUMNS.get(column, column)
    return name.lower() if "-" in name else None


def _schema_for_columns(columns: Sequence[str]) -> pa.Schema:
    return pa.schema(
        (
            pa.field(name, pa.string())
            if _header_for_column(name)
            else RECORD_SCHEMA.field(name)
        )
        for name in columns
    )


def _filter_to_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a row predicate with SQL three-valued logic, where None means unknown.

    Return None instead of a predicate if the filter cannot be evaluated from headers alone.
    """
    if isinstance(condition, datasource.Not):
        predicate = _filter_to_predicate(condition.child)
        return predicate and (
            lambda row: None if (result := predicate(row)) is None else not result
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column == "headers" or column in _BLOCK_COLUMNS:
        return None
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(
            condition, datasource.IsNull
        )
    if isinstance(condition, datasource.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )


def _is_archive(name: str) -> bool:
    return fnmatch(name.removesuffix(".gz"), "[!._]*.warc")


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 256):
        yield from batch.slice(start, 256).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
