"""Distribute the library to executors that don't have it installed."""

import io
import zipfile
from contextlib import closing
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from locuslake.storage import resolve_hadoop_path
from locuslake.workspace import make_unique_path

_ARCHIVE_NAME = "locuslake-code.zip"


def _add_sources(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())


def distribute_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per application.

    Most code is serialized with each task, but a cache that should outlive a task, such as a
    compiled tokenizer, must be in a module that the Python worker imports.
    """
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, files("locuslake"), "locuslake")
    # Write through Hadoop because the shared directory may be on storage that Arrow can't access.
    path = f"{make_unique_path(spark, 'code')}/{_ARCHIVE_NAME}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as sink:
        sink.write(buffer.getvalue())
    file_system.deleteOnExit(hadoop_path.getParent())
    sc.addPyFile(path)
