"""Read and write responses in crawler output format: one ``<response_id>.json`` file per body."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, try_validate_utf8

from hirelake.sources.filesystem import Location
from hirelake.sources.responses import MALFORMED, is_usable, classify_responses

# Files are sharded across numbered subfolders so that tasks can list them in parallel.
NUM_SUBFOLDERS = 32


def write_response_files(
    responses: DataFrame, folder: str, num_subfolders: int = NUM_SUBFOLDERS
) -> int:
    """Write each non-null body, unchanged, into a new folder and return the number of files.

    Spark's text writer would add a newline and choose the file names, so tasks write the files
    directly. Each is written to a temporary path and then renamed; a retried task overwrites it.
    """
    target = Location(responses.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.make_folder()
    uri = _to_arrow_uri(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        temp_name = f".{uuid.uuid4().hex}"
        created_dirs = set()
        for batch in batches:
            for response_id, body in zip(
                batch["response_id"].to_pylist(), batch["body"]
            ):
                parent = f"{root}/{response_id % num_subfolders}"
                if parent not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                with filesystem.open_output_stream(f"{parent}/{temp_name}") as stream:
                    stream.write(body.as_buffer())
                filesystem.move(f"{parent}/{temp_name}", f"{parent}/{response_id}.json")
            yield batch.select(["response_id"])

    bodies = responses.select("response_id", "body").filter(col("body").isNotNull())
    return bodies.mapInArrow(write_partition, "response_id bigint").count()


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``response_id`` and ``body`` of each non-empty response file.

    The body is null if the file is not valid UTF-8.
    """
    files = (
        spark.read.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(folder)
    )
    return files.select(
        regexp_extract("path", r"(-?[0-9]+)\.json\z", 1)
        .try_cast("bigint")
        .alias("response_id"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def find_skipped_files(
    spark: SparkSession, folder: str, num_subfolders: int = NUM_SUBFOLDERS
) -> DataFrame:
    """Return the ``response_id`` and ``status`` of each file that contains no usable page."""
    unusable = classify_responses(read_response_files(spark, folder)).filter(
        ~is_usable()
    )
    empty = _find_empty_files(spark, folder, num_subfolders).withColumn(
        "status", lit(MALFORMED)
    )
    return unusable.select("response_id", "status").unionByName(empty)


def _find_empty_files(
    spark: SparkSession, folder: str, num_subfolders: int
) -> DataFrame:
    """Find empty files in the numbered subfolders, since Spark's scans silently skip them."""
    uri = _to_arrow_uri(Location(spark, folder))

    def scan_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for subfolder_id in batch["id"].to_pylist():
                files = filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{subfolder_id}", allow_not_found=True)
                )
                names = [file.base_name for file in files if file.size == 0]
                ids = [
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ]
                yield pa.record_batch({"response_id": pa.array(ids, pa.int64())})

    return spark.range(num_subfolders).mapInArrow(scan_subfolders, "response_id bigint")


def _to_arrow_uri(location: Location) -> str:
    """Percent-encode the location's URI for Arrow, since Hadoop returns paths unescaped."""
    return quote(location.uri, safe=":/@")
