"""Cache each client's current row in Spark's streaming state store, so micro-batches avoid scanning the stored table.

A load must be validated as a whole before any of its rows are applied, which a single streaming query cannot do
upstream of a stateful operator. A second query therefore holds the state, aggregating the latest row per client.
Each micro-batch looks up its clients there, runs the same logic as the batch job, and submits the rows it writes.

The stored table remains the source of truth. The state is valid only while its latest submission is also the table's
latest change. After a write by another job, or a failure between submission and publish, it is rebuilt from the table.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientbook.functions.text import serialize_cells, deserialize_cells
from clientbook.jobs.merge import read_current_rows, get_latest_folder
from clientbook.jobs.tables import STATE
from clientbook.layout import CLIENT_ID, REPORT_SCHEMA, to_ddl
from clientbook.operators.columns import conform_to_schema, optimizer_barrier
from clientbook.sources.folders import Location, scratch_folder
from clientbook.sources.store import Batch

# A row with only `client` set is a lookup: the aggregation emits that client's current state without changing it.
_INBOX_SCHEMA = {"client": "string", "offer_no": "bigint", "cells": "string"}

# RocksDB keeps the state on disk and checkpoints only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _BatchSubmission(NamedTuple):
    """State update metadata: sequence number, batch id, state generation (`filling`) and partition count."""

    number: int = 0
    batch: str | None = None
    filling: str | None = None
    partitions: int = 0


def _serialize_rows(df: DataFrame) -> DataFrame:
    cells_expr = (
        f"array({', '.join(f'string({name})' for name in REPORT_SCHEMA)}) AS cells"
    )
    return df.selectExpr(f"{CLIENT_ID} AS client", cells_expr).withColumn(
        "cells", serialize_cells(F.col("cells"))
    )


def _deserialize_rows(df: DataFrame) -> DataFrame:
    cast_exprs = (
        f"CAST(cells[{i}] AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(REPORT_SCHEMA.items())
    )
    return df.select(
        optimizer_barrier(deserialize_cells(F.col("cells"))).alias("cells")
    ).selectExpr(*cast_exprs)


class ClientStateStore:
    """Keyed state for one feed, checkpointed under `folder`. The query starts lazily and runs until `stop`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._query: StreamingQuery | None = None
        self._answers: str | None = None
        self._offer = _BatchSubmission()

    def recall(self, batch: Batch, staged_df: DataFrame) -> DataFrame:
        """Look up the pre-batch rows of the clients in `staged_df`. Return all stored rows if the state is stale."""
        last_submission = self._last_offer()
        if not last_submission.batch or not get_latest_folder(batch, STATE).startswith(
            last_submission.batch
        ):
            self._offer = _BatchSubmission(last_submission.number)
            return read_current_rows(batch, STATE)
        self._announce(
            last_submission._replace(number=last_submission.number + 1, batch=batch.id)
        )
        output_dir = scratch_folder(self._spark, "recalled")
        self._send(
            staged_df.select(F.col(CLIENT_ID).alias("client")).dropna().distinct(),
            output_dir,
        )
        return _deserialize_rows(
            self._spark.read.schema("cells string").parquet(output_dir)
        )

    def remember(self, batch: Batch, merged_df: DataFrame) -> None:
        """Upsert `merged_df` into the state. Call after `recall`, once the batch has merged it into the table."""
        num_buckets = batch.buckets(STATE.settled)
        # Spark cannot change a state store's partition count, so also rebuild the state when the table outgrows it.
        if not self._offer.filling or num_buckets > self._offer.partitions:
            self.stop()
            self._announce(
                _BatchSubmission(
                    self._offer.number + 1, batch.id, batch.id, max(num_buckets, 1)
                )
            )
            merged_df = read_current_rows(batch, STATE)
        self._send(
            _serialize_rows(merged_df).withColumn("offer_no", F.lit(self._offer.number))
        )

    def stop(self) -> None:
        if self._query:
            self._query.stop()
        self._query = None

    def _announce(self, submission: _BatchSubmission) -> None:
        """Record a submission. The state is considered stale until the submission's batch is published."""
        self._offer_file(submission.number).create_text(
            json.dumps(submission._asdict())
        )
        self._offer = submission

    def _send(self, df: DataFrame, output_dir: str | None = None) -> None:
        """Run rows through the stateful query and write their clients' resulting state to `output_dir`, if given."""
        self._answers = output_dir
        input_dir = Location(self._spark, f"{self._folder}/{self._offer.filling}/inbox")
        conform_to_schema(df, _INBOX_SCHEMA).write.parquet(
            input_dir.new_temporary_folder("offer"), "append", compression="zstd"
        )
        self._query = self._query or self._start(self._offer)
        self._query.processAllAvailable()

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._answers:
            batch_df.select("cells").dropna().write.parquet(
                self._answers, "append", compression="zstd"
            )
        else:
            # The state is updated only when the output is consumed, so write to the noop sink.
            batch_df.write.save(format="noop", mode="append")

    def _offer_file(self, submission_no: int) -> Location:
        return Location(self._spark, f"{self._folder}/offers/{submission_no:08d}.json")

    def _last_offer(self) -> _BatchSubmission:
        name = Location(self._spark, f"{self._folder}/offers/*.json").last_match()
        return (
            _BatchSubmission(
                **json.loads(
                    self._offer_file(int(name.removesuffix(".json"))).read_text()
                )
            )
            if name
            else _BatchSubmission()
        )

    def _start(self, submission: _BatchSubmission) -> StreamingQuery:
        session = self._spark.newSession()
        folder = f"{self._folder}/{submission.filling}"
        for key, value in (
            _STATE_SETTINGS | {"spark.sql.shuffle.partitions": submission.partitions}
        ).items():
            session.conf.set(key, value)
        # Processed submissions are temporary folders and may be deleted while the input directory is being listed.
        reader = session.readStream.schema(to_ddl(_INBOX_SCHEMA))
        input_df = reader.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        ).parquet(f"{folder}/inbox")
        latest_df = (
            input_df.repartition("client")
            .groupBy("client")
            .agg(F.max_by("cells", "offer_no").alias("cells"))
        )
        writer = latest_df.writeStream.outputMode("update").foreachBatch(self._answer)
        return writer.trigger(processingTime="250 milliseconds").start(
            checkpointLocation=f"{folder}/checkpoint"
        )
