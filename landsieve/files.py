"""Utilities for small files and directories on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any, BinaryIO
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A path resolved with Spark's Hadoop configuration. Intended for manifests and logs, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return _get_jvm_class(self.spark, "hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme and authority that executors need."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def row_groups(self) -> int:
        """Return the file's maximum read parallelism: the row group count for Parquet, otherwise 1."""
        if not self.path.endswith(".parquet"):
            return 1
        reader = _get_jvm_class(self.spark, "parquet.hadoop.ParquetFileReader")
        return (
            reader.readFooter(self._file_system.getConf(), self._hadoop_path)
            .getBlocks()
            .size()
        )

    def make_folder(self) -> HadoopPath:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Write JSON atomically so readers never see a partial file. Never overwrites."""
        temp_path = (
            HadoopPath(self.spark, self.path.rpartition("/")[0])
            / f".{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory. Never overwrites."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)


class TemporaryFolder(HadoopPath):
    """A uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, parent: HadoopPath) -> None:
        super().__init__(
            parent.spark, (parent / f"landsieve-step-{uuid.uuid4().hex}").path
        )

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


@dataclass(frozen=True)
class TaskFolder:
    """A directory in which tasks read and write whole files. ``path`` must be fully qualified."""

    path: str

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Write a file atomically. A failed or duplicate task attempt leaves at most a hidden temporary file."""
        file_system, directory = self._open()
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as output:
            yield output
        file_system.move(temp_path, f"{directory}/{name}")

    def read(self, name: str) -> bytes:
        file_system, directory = self._open()
        with file_system.open_input_stream(
            f"{directory}/{name}", compression=None
        ) as source:
            return source.readall()

    def _open(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(self.path.replace("s3a://", "s3://"), safe=":/@")
        )


def input_paths(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()`` as URL-decoded paths, fetched in one JVM call instead of one per file."""
    joined_uris = _get_jvm_class(df.sparkSession, "hadoop.util.StringUtils").join(
        " ", df._jdf.inputFiles()
    )
    return [unquote(uri) for uri in joined_uris.split(" ") if uri]


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.{name}")
