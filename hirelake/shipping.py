"""Distribute this package to the executors for jobs whose tasks run its Python code."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from hirelake.sources.filesystem import Location
from hirelake.sources.scratch import get_checkpoint_dir

_shipped_contexts = WeakSet()
_ship_lock = threading.Lock()


def ship_package() -> None:
    """Make the package importable on the active session's executors, once per Spark context.

    The archive is written to the shared checkpoint directory so executors added later can fetch it.
    This is a no-op if the package was itself loaded from an archive, as with ``--py-files``.
    """
    spark = SparkSession.active()
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        target = Location(
            spark,
            f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.escaped_uri)
        _shipped_contexts.add(spark.sparkContext)
