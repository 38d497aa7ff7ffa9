"""Tests for the data sources that read landed files and write named output files."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest

from clientbook.sources import landed_files
from clientbook.sources.landed_files import LandedFiles
from clientbook.sources.named_files import NamedFileWriter, write_named_files


def read_folder_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def inbox(tmp_path) -> Path:
    (folder := tmp_path / "caixa de entrada 100%").mkdir()
    return folder


def test_offsets_track_each_arrival_once_and_survive_restart(
    inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed_files, "BYTES_PER_TASK", 1)
    source = LandedFiles(
        {"path": f"file:{inbox}", "listings": f"file:{tmp_path}/listings"}
    )

    def read_contents(reader, start: int, end: int) -> list[list[bytes]]:
        partitions = reader.partitions({"listing": start}, {"listing": end})
        return sorted(
            batch["content"].to_pylist()
            for partition in partitions
            for batch in reader.read(partition)
        )

    initial_reader = source.streamReader(None)
    assert initial_reader.latestOffset() == initial_reader.initialOffset()
    (inbox / "_a").write_bytes(b"a")
    (inbox / "b.gz").write_bytes(b"")
    assert (
        initial_reader.latestOffset() == initial_reader.latestOffset() == {"listing": 1}
    )
    assert read_contents(initial_reader, 0, 1) == [[b""], [b"a"]]

    (inbox / "old").write_bytes(b"old")
    os.utime(inbox / "old", (0, 0))
    (inbox / "b.gz").write_bytes(b"completed")
    restarted_reader = source.streamReader(None)
    assert restarted_reader.latestOffset() == {"listing": 2}
    assert read_contents(restarted_reader, 1, 2) == [[b"completed"], [b"old"]]


def test_file_changed_after_listing_is_deferred_by_stream_and_fails_batch_read(
    inbox, tmp_path
):
    source = LandedFiles(
        {"path": f"file:{inbox}", "listings": f"file:{tmp_path}/listings"}
    )
    stream_reader = source.streamReader(None)
    batch_reader = source.reader(None)

    def read_contents(offset: int) -> list[bytes]:
        (partition,) = stream_reader.partitions(
            {"listing": offset - 1}, {"listing": offset}
        )
        return sorted(
            content
            for batch in stream_reader.read(partition)
            for content in batch["content"].to_pylist()
        )

    for name in (".renamed", "growing", "steady"):
        (inbox / name).write_text(name)
    assert stream_reader.latestOffset() == {"listing": 1}
    (inbox / ".renamed").rename(inbox / "renamed")
    (inbox / "growing").write_text("growing no more")
    assert stream_reader.latestOffset() == {"listing": 2}
    assert (read_contents(1), read_contents(2)) == (
        [b"steady"],
        [b".renamed", b"growing no more"],
    )
    with pytest.raises(OSError, match="changed or removed.*growing"):
        list(batch_reader.read(*batch_reader.partitions()))

    inbox.rename(tmp_path / "out of reach")
    with pytest.raises(FileNotFoundError):
        read_contents(2)


def test_writes_named_files_with_chunks_in_order(spark, tmp_path):
    rows = [("a/é.csv", 2, "two"), ("_b", 1, None), ("a/é.csv", 1, "one,")]
    chunks_df = spark.createDataFrame(rows, "name string, position int, content string")
    write_named_files(chunks_df, str(tmp_path / "out"))
    assert read_folder_files(tmp_path / "out") == {
        "a/é.csv": b"one,two",
        "_b": b"",
        "_SUCCESS": b"2 files\n",
    }
    with pytest.raises(FileExistsError):
        write_named_files(chunks_df, str(tmp_path / "out"))


def test_task_retry_writes_one_complete_file_per_name(tmp_path):
    batch = pa.record_batch(
        {
            "name": ["1/report.csv", "2/report.csv", "2/report.csv"],
            "content": [b"a", b"b", b"c"],
        }
    )

    def fail_after_partial_batch():
        yield batch[:2]
        raise OSError("executor lost")

    writer = NamedFileWriter(f"file:{tmp_path}")
    with pytest.raises(OSError, match="executor lost"):
        writer.write(fail_after_partial_batch())
    assert not (tmp_path / "2/report.csv").exists()
    writer.commit([writer.write(iter([batch]))])
    assert read_folder_files(tmp_path) == {
        "1/report.csv": b"a",
        "2/report.csv": b"bc",
        "_SUCCESS": b"2 files\n",
    }


def test_path_traversal_aborts_write(spark, tmp_path):
    with pytest.raises(Exception, match="no file inside"):
        write_named_files(
            spark.sql("SELECT '../x' AS name, 1 AS position, 'x' AS content"),
            str(tmp_path / "out"),
        )
    assert list(tmp_path.rglob("*")) == [tmp_path / "out"]
