"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any URI that Spark can read.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or folder on a file system accessible to the session."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The absolute URI, with its scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def escaped_uri(self) -> str:
        """The absolute URI with spaces and other special characters percent-encoded."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def matches(self) -> list[str]:
        """Return the URIs that match this location as a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, raising ``FileExistsError`` if it exists or the rename fails."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def delete(self) -> None:
        self._fs.delete(self._path, True)
