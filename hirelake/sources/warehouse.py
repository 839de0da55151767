"""A directory of versioned Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and Spark cannot overwrite a path it is reading. Each job
therefore writes new directories, then commits a small manifest listing every table's parts::

    tables/<table>/<part>/      immutable Parquet files
    versions/<number>.json      table -> schema and parts; the highest number is current

An interrupted job commits nothing, and its files stay invisible to readers. Nothing is deleted, so
a snapshot remains readable for as long as needed. Only one writer is supported at a time.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.session import run_concurrently
from hirelake.sources.filesystem import Location
from hirelake.sources.scratch import new_scratch_path


class MissingTableError(LookupError):
    """Raised when a table does not exist in the requested warehouse version."""


class Snapshot:
    """One version of a warehouse, providing a consistent view across its tables.

    ``notes`` holds metadata that jobs commit along with the tables, such as a stream's last
    batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        version: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.folder = warehouse_dir
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Scan a table or selected ``parts``. Raises ``MissingTableError`` for an unknown table."""
        return self._scan(
            self.schema(name), self.parts(name) if parts is None else parts
        )

    def schema(self, name: str) -> StructType:
        if name not in self:
            raise MissingTableError(
                f"the warehouse at {self.folder} has no table {name!r}"
            )
        return StructType.fromJson(self.tables[name]["schema"])

    def parts(self, name: str) -> list[str]:
        """Return the table's data paths: relative to the warehouse, or URIs if attached."""
        return self.tables[name]["parts"] if name in self else []

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        paths = [
            f"{self.folder}/{part}" if part.startswith("tables/") else part
            for part in parts
        ]
        return self.spark.read.schema(schema).parquet(*paths)


class Transaction(Snapshot):
    """The next, uncommitted warehouse version, with read-your-writes semantics."""

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written rows."""
        return self._write(name, df, earlier=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing data and return a scan of the new rows.

        Columns are matched by name and must have the same types. The table is created if missing.
        """
        if name in self:
            schema = self.schema(name)
            expected = {field.name: field.dataType.simpleString() for field in schema}
            if dict(df.dtypes) != expected:
                raise ValueError(
                    f"{name} has the columns {expected}, not {dict(df.dtypes)}"
                )
            df = df.select(*schema.names)
        return self._write(name, df, earlier=self.parts(name))

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite and append to tables concurrently. The writes must be independent."""
        run_concurrently(
            self.spark,
            *[partial(self.replace, name, df) for name, df in (replace or {}).items()],
            *[partial(self.append, name, df) for name, df in (append or {}).items()],
        )

    def append_each(
        self,
        df: DataFrame,
        table_col: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``table_col``, with that table's columns.

        A single partitioned write avoids recomputing expensive rows. Missing tables are created.
        """
        part = self._new_part(next(iter(columns_by_table)))
        df.withColumn("table", table_col).write.partitionBy("table").parquet(
            f"{self.folder}/{part}"
        )
        for name, columns in columns_by_table.items():
            Location(self.spark, f"{self.folder}/{part}/table={name}").make_folder()
            parts = [*self.parts(name), f"{part}/table={name}"]
            self.tables[name] = {
                "schema": df.select(*columns).schema.jsonValue(),
                "parts": parts,
            }

    def compact(self, name: str, num_parts: int) -> None:
        """Compact the table's latest ``num_parts`` parts into one."""
        self._write(
            name,
            self.read(name, self.parts(name)[-num_parts:]),
            self.parts(name)[:-num_parts],
        )

    def rewrite(self, name: str, parts: Sequence[str], df: DataFrame) -> list[str]:
        """Replace the given ``parts`` with ``df`` and return the new parts, one per file."""
        replaced_parts = set(parts)
        retained_parts = [
            part for part in self.parts(name) if part not in replaced_parts
        ]
        files = sorted(self._write(name, df, retained_parts).inputFiles())
        new_parts = [
            f"{self.parts(name)[-1]}/{uri.rpartition('/')[2]}" for uri in files
        ]
        self.tables[name]["parts"] = [*retained_parts, *new_parts]
        return new_parts

    def drop(self, *names: str) -> None:
        """Drop tables from this version if they exist. Earlier versions are unaffected."""
        for name in names:
            self.tables.pop(name, None)

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register external Parquet files as a table without copying them.

        The files are never modified. Later changes are written under the warehouse directory.
        """
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "parts": [Location(self.spark, path).uri],
        }

    def _new_part(self, name: str) -> str:
        return f"tables/{name}/{self.version:08d}-{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame, earlier: list[str]) -> DataFrame:
        part = self._new_part(name)
        df.write.parquet(f"{self.folder}/{part}")
        self.tables[name] = {"schema": df.schema.jsonValue(), "parts": [*earlier, part]}
        return self._scan(df.schema, [part])


class Warehouse:
    """Versioned tables stored under ``warehouse_dir``.

    The directory need not exist yet and defaults to a new scratch directory.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None):
        self.spark = spark
        self.folder = str(warehouse_dir or new_scratch_path(spark, "warehouse")).rstrip(
            "/"
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, defaulting to the current one. Version 0 has no tables."""
        version = self._current_version() if version is None else version
        manifest = json.loads(self._listing(version).read_text()) if version else {}
        tables = manifest.get("tables", {})
        notes = manifest.get("notes", {})
        return Snapshot(self.spark, self.folder, version, tables, notes)

    def read(self, name: str) -> DataFrame:
        """Read a table's current version. Use one ``snapshot`` for consistent multi-table reads."""
        return self.snapshot().read(name)

    def draft(self) -> Transaction:
        """Begin a transaction. Its changes are invisible to readers until ``publish``."""
        base = self.snapshot()
        return Transaction(
            self.spark, self.folder, base.version + 1, base.tables, base.notes
        )

    def publish(self, txn: Transaction) -> None:
        """Commit the transaction. Raises FileExistsError if another writer committed first."""
        temp_manifest = Location(
            self.spark, f"{self.folder}/versions/.{uuid.uuid4().hex}"
        )
        temp_manifest.write_text(json.dumps({"tables": txn.tables, "notes": txn.notes}))
        temp_manifest.move_to(self._listing(txn.version))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it on exit. Nothing is committed if the block raises."""
        txn = self.draft()
        yield txn
        self.publish(txn)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories unreferenced by the latest versions, for manual archival or deletion.

        Directories that an in-progress job may be writing are never included.
        """
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        current = self._current_version()
        snapshots = map(
            self.snapshot, range(max(current - keep_versions, 0) + 1, current + 1)
        )
        parts = {
            part
            for snapshot in snapshots
            for name in snapshot.tables
            for part in snapshot.parts(name)
        }
        referenced = parts | {part.rpartition("/")[0] for part in parts}
        unused = []
        for uri in Location(self.spark, f"{self.folder}/tables/*/[0-9]*-*").matches():
            *_, table, part = uri.split("/")
            if (
                int(part.partition("-")[0]) <= current
                and f"tables/{table}/{part}" not in referenced
            ):
                unused.append(uri)
        # Tables written together share a directory, but can become unreferenced independently.
        for uri in Location(
            self.spark, f"{self.folder}/tables/*/[0-9]*-*/table=*"
        ).matches():
            part = "/".join(uri.split("/")[-4:])
            if part not in referenced and part.rpartition("/")[0] in referenced:
                unused.append(uri)
        return unused

    def _current_version(self) -> int:
        latest_manifest = Location(
            self.spark, f"{self.folder}/versions/*.json"
        ).last_match()
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _listing(self, version: int) -> Location:
        return Location(self.spark, f"{self.folder}/versions/{version:012d}.json")
