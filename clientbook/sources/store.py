"""Parquet tables with atomic multi-table commits.

Plain Parquet can't be updated in place, and a job that fails mid-overwrite destroys the table. Jobs
therefore write only to new directories under `<root>/<table>`, and commit by publishing a small manifest
(the listing) of each table's directories. A table is the union of the rows in those directories.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.layout import Schema, to_ddl, texts
from clientbook.operators.columns import conform_to_schema
from clientbook.sources.buckets import read_bucketed, write_bucketed
from clientbook.sources.folders import Location, scratch_folder
from clientbook.sources.splits import dense_write_options, read_with_small_splits

_log = logging.getLogger(__name__)

# Maps each table name to its directory names, oldest first.
Listing = dict[str, list[str]]


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    `subfolder` is the name and SQL expression of a partition column; its values must be path-safe.
    A table with `bucket_by` is always rewritten in full by `Batch.replace_bucketed`.
    A `dense` table uses stronger compression and is read with `read_with_small_splits`.
    """

    name: str
    schema: Schema
    subfolder: tuple[str, str] | None = None
    sort_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    write_options: Mapping[str, str] = field(default_factory=dict)
    dense: bool = False

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return ("batch", *(self.subfolder or ())[:1])


class Tables:
    """A view of the tables under a root directory, as defined by a listing."""

    def __init__(self, spark: SparkSession, root: str, listing: Listing):
        self.spark = spark
        self.root = root
        self._listing = listing

    def listing(self) -> Listing:
        return self._listing

    def frozen(self) -> Tables:
        """Return a point-in-time snapshot for consistent reads across tables."""
        return Tables(self.spark, self.root, dict(self.listing()))

    def folders(self, table: Table) -> list[str]:
        return self.listing().get(table.name, [])

    def path(self, table: Table, folder: str) -> str:
        return f"{self.root}/{table.name}/batch={folder}"

    def buckets(self, table: Table) -> int:
        """Return a bucketed table's bucket count, parsed from its directory name, or 0 if it was never written."""
        return max(
            (int(folder.rpartition("=")[2]) for folder in self.folders(table)),
            default=0,
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        snapshot = self.frozen()
        if table.bucket_by and (num_buckets := snapshot.buckets(table)):
            path = Location(
                self.spark, snapshot.path(table, *snapshot.folders(table))
            ).uri()
            return read_bucketed(
                self.spark, path, table.schema, table.bucket_by, num_buckets
            )
        return snapshot.read_folders(table, snapshot.folders(table))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self.scan(table, folders).selectExpr(*table.schema)

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given directories, including partition columns. `batch` increases with each write."""
        schema = texts(*table.folder_columns) | table.schema
        if not folders:
            return conform_to_schema(
                self.spark.range(0).drop("id").filter("false"), schema
            )
        paths = [self.path(table, folder) for folder in folders]

        def read(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(to_ddl(schema))
                .option("basePath", f"{self.root}/{table.name}")
                .parquet(*paths)
            )

        sizes = (Location(self.spark, path).size() for path in paths)
        return (
            read_with_small_splits(self.spark, read, sizes)
            if table.dense
            else read(self.spark)
        )


class Store(Tables):
    """The latest committed tables. Concurrent reads are safe; if two writers overlap, the later commit fails."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"), {})
        self._last_seen: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty temporary store for the lifetime of this Spark application."""
        return cls(spark, scratch_folder(spark, "store"))

    def listing(self) -> Listing:
        return self._published()[1]

    def initialize(self, table: Table, df: DataFrame) -> None:
        """Seed a table with its initial rows, unless it has already been written."""
        with self.batch() as batch:
            if table.name not in batch.listing():
                batch.replace(table, df)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Group writes into a transaction that commits when the block exits. Nothing is committed if it raises."""
        version, base_listing = self._published()
        batch = Batch(self, version + 1, dict(base_listing))
        yield batch
        if changed_tables := [
            name
            for name, folders in batch.listing().items()
            if folders != base_listing.get(name)
        ]:
            self._listing_file(batch.number).create_text(json.dumps(batch.listing()))
            _log.info(
                "published %s in batch %s of %s",
                ", ".join(changed_tables),
                batch.id,
                self.root,
            )

    def _listing_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{version:08d}.json")

    def _published(self) -> tuple[int, Listing]:
        """Return the latest version and its listing. Only the first call globs; later calls probe for newer ones."""
        version = self._last_seen
        if version is None:
            latest_file = Location(
                self.spark, f"{self.root}/versions/*.json"
            ).last_match()
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        while self._listing_file(version + 1).exists():
            version += 1
        self._last_seen = version
        return version, (
            json.loads(self._listing_file(version).read_text()) if version else {}
        )


class Batch(Tables):
    """A view of the tables including one job's uncommitted writes. Unbucketed writes read back and return new rows."""

    def __init__(self, store: Store, number: int, listing: Listing):
        super().__init__(store.spark, store.root, listing)
        self.number = number
        self.id = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        self._writes: Counter[str] = Counter()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        folder = self._new_folder(table)
        partition_cols = table.folder_columns[1:]
        df = conform_to_schema(df, table.schema)
        if table.subfolder:
            df = df.withColumn(table.subfolder[0], F.expr(table.subfolder[1]))
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        options = {
            **(dense_write_options(df) if table.dense else {}),
            **table.write_options,
        }
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            self.path(table, folder)
        )
        entries = (
            sorted(Location(self.spark, self.path(table, folder)).names())
            if partition_cols
            else []
        )
        new_folders = (
            [f"{folder}/{name}" for name in entries if "=" in name]
            if partition_cols
            else [folder]
        )
        self._listing[table.name] = [*self.folders(table), *new_folders]
        return self.read_folders(table, [folder])

    def append_unseen(
        self, table: Table, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append only the rows whose keys are not already in the table."""
        return self.append(table, df.join(self.read(table), list(keys), "left_anti"))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self.release(table, self.folders(table))
        return self.append(table, df)

    def replace_bucketed(self, table: Table, df: DataFrame, num_buckets: int) -> None:
        folder = f"{self._new_folder(table)}/buckets={num_buckets}"
        path = Location(self.spark, self.path(table, folder)).uri()
        write_bucketed(
            conform_to_schema(df, table.schema),
            path,
            table.bucket_by,
            num_buckets,
            table.write_options,
        )
        self._listing[table.name] = [folder]

    def release(self, table: Table, folders: Collection[str]) -> None:
        """Remove directories from a table's listing. Their files are retained for readers of earlier snapshots."""
        if removed := set(folders):
            self._listing[table.name] = [
                folder for folder in self.folders(table) if folder not in removed
            ]

    def _new_folder(self, table: Table) -> str:
        self._writes[table.name] += 1
        return f"{self.id}-{self._writes[table.name]:02d}"
