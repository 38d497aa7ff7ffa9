"""A Spark data source that writes files with custom names, which Spark's built-in writers don't support.

Tasks write each file to a staging directory and rename it once complete, so output files are never partial and task
retries create no duplicates. Commit only cleans up files staged by failed attempts and writes a `_SUCCESS` marker.
Abort does the same cleanup without writing the marker.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)

from clientbook.session import register_source
from clientbook.sources.filesystems import resolve
from clientbook.sources.folders import Location

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20


@dataclass
class NamedFileCommitMessage(WriterCommitMessage):
    count: int


class NamedFileWriter(DataSourceArrowWriter):
    """Writes rows of `name` and `content`. All rows with the same name must be contiguous within one partition."""

    def __init__(self, uri: str):
        self._uri = uri
        self._drafts = f"_drafts-{uuid.uuid4().hex}"
        fs, folder = resolve(uri)
        fs.create_dir(f"{folder}/{self._drafts}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> NamedFileCommitMessage:
        fs, folder = resolve(self._uri)
        rows = (
            row
            for batch in iterator
            for row in zip(batch["name"].to_pylist(), batch["content"].to_pylist())
        )
        message = NamedFileCommitMessage(0)
        for name, chunks in groupby(rows, itemgetter(0)):
            if not name or {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"{name!r} names no file inside the output folder")
            temp_path = f"{folder}/{self._drafts}/{uuid.uuid4().hex}"
            target_path = f"{folder}/{name}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                for _, chunk in chunks:
                    stream.write(chunk or b"")
            if not fs.get_file_info(target_path).is_file:
                fs.create_dir(posixpath.dirname(target_path))
                fs.move(temp_path, target_path)
            message.count += 1
        return message

    def commit(self, messages: Sequence[NamedFileCommitMessage]) -> None:
        fs, folder = resolve(self._uri)
        fs.delete_dir(f"{folder}/{self._drafts}")
        with fs.open_output_stream(f"{folder}/_SUCCESS") as marker:
            marker.write(
                f"{sum(message.count for message in messages)} files\n".encode()
            )

    def abort(self, messages: Sequence[NamedFileCommitMessage | None]) -> None:
        fs, folder = resolve(self._uri)
        fs.delete_dir(f"{folder}/{self._drafts}")


class NamedFiles(DataSource):
    """Options: `path` (output directory), as a `Location.uri`."""

    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: object, overwrite: bool) -> NamedFileWriter:
        return NamedFileWriter(self.options["path"])


def write_named_files(df: DataFrame, path: str) -> None:
    """Write one file per `name` (a relative path) to a new directory, concatenating `content` in `position` order.

    Each file is written by a single task, so this is best suited to files of bounded size.
    """
    target = Location(df.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    register_source(df.sparkSession, NamedFiles)
    sorted_df = df.repartition("name").sortWithinPartitions("name", "position")
    sorted_df.selectExpr("name", "binary(content) AS content").write.save(
        target.uri(), NamedFiles.name(), "append"
    )
