"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.schemas import INPUT_TABLES, WAREHOUSE_TABLES
from hirelake.sources.filesystem import Location
from hirelake.sources.warehouse import Transaction, Warehouse

# Maximum input size per micro-batch while a stream processes a backlog.
BATCH_BYTES = 256 * 2**30

_MIN_TASK_BYTES = 128 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20
_MAX_REREADS = 6


class DataFolder:
    """Reader for the input tables in a directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Scan a table. The result supports predicate pushdown and column pruning."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def spread(self, name: str) -> DataFrame:
        """Scan a table with enough parallelism for expensive per-row work, such as parsing.

        A table with too few splits to use all cores is repartitioned by its key, with a partition
        count based on its size. Large tables are read without a shuffle.
        """
        df = self.table(name)
        num_partitions = self._tasks_to_deal_over(name)
        return df.repartition(num_partitions, df.columns[0]) if num_partitions else df

    def shared_out(self, name: str) -> DataFrame:
        """Like ``spread``, but with no shuffle: each task scans a small table for a hash bucket."""
        df = self.table(name)
        num_buckets = min(self._tasks_to_deal_over(name), _MAX_REREADS)
        bucket = pmod(F.hash(df.columns[0]), lit(num_buckets))
        return reduce(
            DataFrame.union,
            [df.filter(bucket == n) for n in range(num_buckets)] or [df],
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing files, followed by newly arriving ones."""
        path = self._path(name)
        if Location(self.spark, path).is_file():
            # The file source accepts directories and glob patterns, but not a single file path.
            path = f"{self.folder}/{{{name}}}.parquet"
        reader = self.spark.readStream.schema(INPUT_TABLES[name])
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)

    def as_warehouse(self, warehouse_dir: str | None = None) -> Warehouse:
        """Return a warehouse initialized with the stored employers, vacancies and rates.

        If ``warehouse_dir`` already contains a warehouse, it is returned unchanged.
        """
        warehouse = Warehouse(self.spark, warehouse_dir)
        if not warehouse.snapshot().version:
            with warehouse.transaction() as txn:
                self.attach_to(txn, *WAREHOUSE_TABLES)
        return warehouse

    def attach_to(self, txn: Transaction, *names: str) -> None:
        """Register tables in a warehouse without moving or modifying the source files."""
        for name in names:
            txn.attach(name, self._path(name), INPUT_TABLES[name])

    def _tasks_to_deal_over(self, name: str) -> int:
        """Return the target partition count, or 0 if the table already has enough splits."""
        num_files, size_bytes = Location(self.spark, self._path(name)).files_and_bytes()
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
        )
        return (
            num_tasks
            if 2 * max(num_files, size_bytes // _ROW_GROUP_BYTES, 1) <= num_tasks
            else 0
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
