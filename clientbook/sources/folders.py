"""Paths on any file system Spark supports, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clientbook.sources.splits import dense_write_options, read_with_small_splits

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, such as `hdfs://name/folder`."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Treat this path as a glob and return the lexicographically last matching name, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def names(self) -> list[str]:
        """List the entry names in this directory."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def new_temporary_folder(self, prefix: str, lasting: bool = False) -> str:
        """Create a unique subdirectory, deleted when its `scratch_scope` exits, or when Spark exits if `lasting`."""
        name = f"/{prefix}-{uuid.uuid4().hex}"
        folder = self._path.suffix(name)
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        if not lasting and (scope := _scope.get()):
            scope.callback(self._fs.cancelDeleteOnExit, folder)
            scope.callback(self._fs.delete, folder, True)
        return self.path.rstrip("/") + name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so a long-running stream doesn't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="clientbook-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Create an empty temporary directory in shared storage. If `lasting`, it outlives any `scratch_scope`."""
    return Location(spark, shared_folder(spark)).new_temporary_folder(prefix, lasting)


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives Spark accurate size statistics.
    Set `dense` for highly compressible data, such as report rows, to read it back with `read_with_small_splits`.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.mode("append").options(
        **(dense_write_options(df) if dense else {})
    ).parquet(path)

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(df.schema).parquet(path)

    return (
        read_with_small_splits(spark, read, [Location(spark, path).size()])
        if dense
        else read(spark)
    )


def materialize_with_metrics(
    df: DataFrame, dense: bool = False, **aggregates: Column
) -> tuple[DataFrame, SimpleNamespace]:
    """Materialize a DataFrame and also return named aggregates, observed during the write to avoid a second job."""
    observation = Observation()
    result = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        dense,
    )
    return result, SimpleNamespace(**observation.get)


class RollingMaterializer:
    """Materializes a chain of steps, deleting each result and its intermediate tables once the next is written."""

    def __init__(self) -> None:
        self._held = ExitStack()
        if scope := _scope.get():
            scope.enter_context(self._held)

    def store(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        with ExitStack() as step_scope:
            token = _scope.set(step_scope)
            try:
                result = materialize(step(*args))
            finally:
                _scope.reset(token)
            self._held.close()
            self._held.enter_context(step_scope.pop_all())
        return result
