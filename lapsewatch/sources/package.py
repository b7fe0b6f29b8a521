"""Distribute this package to the executors for jobs that run its NumPy code inside tasks."""

import io
import zipfile
from importlib import resources
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from lapsewatch.sources.folders import resolve_hadoop_path
from lapsewatch.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors via a zip archive in the shared folder, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        path = f"{new_scratch_path(spark)}.zip"
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(_build_archive())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("lapsewatch", resources.files("lapsewatch"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
