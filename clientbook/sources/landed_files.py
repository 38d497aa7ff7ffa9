"""A batch and streaming Spark data source that reads every file under a directory.

Spark's built-in readers skip empty files and names starting with `_` or `.`, but every delivered file needs an
outcome. This source records the files it finds in a numbered Parquet listing in shared storage, one row group per task.
Each task reads its row group and then those files, so plans hold no file names and no content goes through the driver.

The streaming offset is the latest listing number, and each listing contains only files absent from earlier ones.
A replayed batch therefore gets the same files, and late-arriving files are picked up regardless of age.

Copy tools write to a temporary name and then rename, so a listed file may have grown or disappeared by the time it is
read. A stream skips it, since the next listing picks up the changed file. A batch read has no next listing, and fails.
"""

from __future__ import annotations

import hashlib
import logging
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from clientbook.sources.filesystems import resolve

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The target input size per task, and the per-file open cost that counts toward it.
BYTES_PER_TASK = 32 * 1024 * 1024
_OPENING_BYTES = 256 * 1024

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "arrival_id": pa.int64(),
        "size": pa.int64(),
    }
)


def _arrival_id(file: FileInfo) -> int:
    """Hash a file's size, mtime and path, so a file replaced or completed under the same name gets a new ID."""
    fingerprint = f"{file.size} {file.mtime_ns} {file.path}".encode()
    return int.from_bytes(
        hashlib.blake2b(fingerprint, digest_size=8).digest(), signed=True
    )


def _partition_files(files: Iterable[FileInfo]) -> Iterator[list[FileInfo]]:
    partition, size = [], 0
    for file in files:
        if partition and size + file.size > BYTES_PER_TASK:
            yield partition
            partition, size = [], 0
        partition.append(file)
        size += file.size + _OPENING_BYTES
    if partition:
        yield partition


@dataclass
class _FilePartition(InputPartition):
    """The files assigned to one task."""

    listing: int
    row_group: int


@dataclass
class _LandingZone:
    """A landing directory (`folder`) and the directory that stores its file listings (`listings`)."""

    folder: str
    listings: str

    def _unseen_files(self, seen_ids: np.ndarray) -> Iterator[FileInfo]:
        """Yield files whose arrival ID is not in the sorted `seen_ids`, listing one directory at a time."""
        fs, root = resolve(self.folder)
        folders = [root]
        while folders:
            entries = fs.get_file_info(FileSelector(folders.pop()))
            folders += [
                entry.path for entry in entries if entry.type == FileType.Directory
            ]
            files = [entry for entry in entries if entry.is_file]
            ids = np.fromiter(map(_arrival_id, files), np.int64)
            yield from compress(
                files, seen_ids.searchsorted(ids) == seen_ids.searchsorted(ids, "right")
            )

    def _open_listing(self, number: int) -> pq.ParquetFile:
        fs, listings_dir = resolve(self.listings)
        return pq.ParquetFile(f"{listings_dir}/{number:08d}.parquet", filesystem=fs)

    def is_listed(self, number: int) -> bool:
        fs, listings_dir = resolve(self.listings)
        return fs.get_file_info(f"{listings_dir}/{number:08d}.parquet").is_file

    def write_listing(self, number: int, seen_ids: np.ndarray) -> None:
        """Atomically write a numbered listing of the unseen files, if there are any."""
        partitions = _partition_files(self._unseen_files(seen_ids))
        if not (first := next(partitions, None)):
            return
        fs, listings_dir = resolve(self.listings)
        fs.create_dir(listings_dir)
        temp_path = f"{listings_dir}/{uuid.uuid4().hex}.draft"
        with pq.ParquetWriter(temp_path, _LISTING_SCHEMA, filesystem=fs) as writer:
            for files in chain([first], partitions):
                columns = zip(
                    *(
                        (file.path, file.mtime_ns // 1000, _arrival_id(file), file.size)
                        for file in files
                    )
                )
                writer.write_table(
                    pa.table(list(map(list, columns)), schema=_LISTING_SCHEMA)
                )
        fs.move(temp_path, f"{listings_dir}/{number:08d}.parquet")

    def arrivals(self, number: int) -> np.ndarray:
        with self._open_listing(number) as listing:
            return listing.read(["arrival_id"])["arrival_id"].to_numpy()

    def shares(self, number: int) -> list[_FilePartition]:
        with self._open_listing(number) as listing:
            return [
                _FilePartition(number, row_group)
                for row_group in range(listing.num_row_groups)
            ]

    def read(self, partition: _FilePartition) -> pa.Table:
        """Read a partition's files. `content` is null for files that were removed or changed size since listing."""
        fs, root = resolve(self.folder)

        def read_content(path: str, expected_size: int) -> bytes | None:
            try:
                with fs.open_input_stream(path, compression=None) as stream:
                    content = stream.read()
            except FileNotFoundError:
                # Fail if the task can't see the landing directory, rather than treating its files as deleted.
                if fs.get_file_info(root).type != FileType.Directory:
                    raise
                return None
            return content if len(content) == expected_size else None

        with self._open_listing(partition.listing) as listing:
            files = listing.read_row_group(partition.row_group)
        contents = pa.array(
            map(read_content, files["path"].to_pylist(), files["size"].to_pylist()),
            pa.binary(),
        )
        return files.drop_columns("size").append_column("content", contents)


def _get_changed_paths(files: pa.Table) -> list[str]:
    return files["path"].filter(files["content"].is_null()).to_pylist()


class _FolderReader(DataSourceReader):
    """Batch reader that lists the directory when first planned and reuses that listing on every execution."""

    def __init__(self, landing_zone: _LandingZone):
        self._inbox = landing_zone

    def partitions(self) -> list[_FilePartition]:
        if not self._inbox.is_listed(1):
            self._inbox.write_listing(1, np.empty(0, np.int64))
        return self._inbox.shares(1) if self._inbox.is_listed(1) else []

    def read(self, partition: _FilePartition | None) -> Iterator[pa.RecordBatch]:
        if partition:
            files = self._inbox.read(partition)
            if changed_paths := _get_changed_paths(files):
                raise OSError(
                    f"changed or removed since the folder was listed: {', '.join(changed_paths)}"
                )
            yield from files.to_batches()


class _FolderStreamReader(DataSourceStreamReader):
    """Stream reader that tracks an eight-byte ID per file and restores the IDs from the listings after a restart."""

    def __init__(self, landing_zone: _LandingZone):
        self._inbox = landing_zone
        self._last = 0
        self._seen = np.empty(0, np.int64)

    def _catch_up(self) -> None:
        end = next(
            number
            for number in count(self._last + 1)
            if not self._inbox.is_listed(number)
        )
        if new_ids := [
            self._inbox.arrivals(number) for number in range(self._last + 1, end)
        ]:
            self._last, self._seen = end - 1, np.sort(
                np.concatenate([self._seen, *new_ids])
            )

    def initialOffset(self) -> dict[str, int]:
        return {"listing": 0}

    def latestOffset(self) -> dict[str, int]:
        self._catch_up()
        self._inbox.write_listing(self._last + 1, self._seen)
        self._catch_up()
        return {"listing": self._last}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_FilePartition]:
        numbers = range(start["listing"] + 1, end["listing"] + 1)
        return [
            partition for number in numbers for partition in self._inbox.shares(number)
        ]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        files = self._inbox.read(partition)
        for path in _get_changed_paths(files):
            logging.getLogger(__name__).warning(
                "passing over %s, which was changed or removed after it landed", path
            )
        yield from files.drop_null().to_batches()


class LandedFiles(DataSource):
    """Options: `path` (landing directory) and `listings` (dedicated shared directory), each as a `Location.uri`."""

    @classmethod
    def name(cls) -> str:
        return "landed_files"

    def schema(self) -> str:
        return (
            "path string, modified_at timestamp_ntz, arrival_id bigint, content binary"
        )

    def reader(self, schema: object) -> DataSourceReader:
        return _FolderReader(
            _LandingZone(self.options["path"], self.options["listings"])
        )

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FolderStreamReader(
            _LandingZone(self.options["path"], self.options["listings"])
        )
