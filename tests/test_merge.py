"""Tests for merging into bucketed tables: results, writes, shuffle avoidance and data skipping."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clientbook.jobs import merge
from clientbook.jobs.load import load_reports, replay_on_state
from clientbook.jobs.merge import (
    initialize_table,
    read_current_rows,
    compact_tables,
    upsert_rows,
    read_with_search_keys,
)
from clientbook.jobs.state import initialize_state
from clientbook.jobs.tables import SNAPSHOTS, STATE, KeyedTable
from clientbook.layout import CLIENT_ID, ID_DIGITS
from clientbook.operators.columns import conform_to_schema
from clientbook.operators.lookup import find_digit_matches, find_exact_matches
from clientbook.sources import buckets
from clientbook.sources.store import Batch, Store
from tests.builders import client, create_input_df, load, collect_sorted_rows

NOTES = KeyedTable("notes", {"id": "bigint", "note": "string"}, "id")


def notes(spark, notes_by_id: dict[int, str]) -> DataFrame:
    return spark.createDataFrame(list(notes_by_id.items()), "id bigint, note string")


def get_bucketed_scan_paths(df: DataFrame) -> list[list[str]]:
    """Return the physical plan nodes on the path from the root to each bucketed table scan."""
    scan_paths, current_path = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        current_path = [
            *(node for node in current_path if node[0] < depth),
            (depth, line[depth:]),
        ]
        if "Bucketed: " in line:
            scan_paths.append([node for _, node in current_path])
    return scan_paths


def assert_not_shuffled(df: DataFrame) -> None:
    scan_paths = get_bucketed_scan_paths(df)
    assert scan_paths and all("Bucketed: true" in path[-1] for path in scan_paths)
    assert not [
        node for path in scan_paths for node in path if "Exchange" in node.split()[0]
    ]


@pytest.fixture(scope="module")
def clients(spark, tmp_path_factory) -> Store:
    """Create a store with synthetic, punctuated client IDs in four buckets and a few uncompacted updates."""
    store = Store(spark, str(tmp_path_factory.mktemp("clients") / "o'brien é 100%"))
    clients_df = spark.range(0, 16_000, 2).selectExpr(
        f"format_string('%05d-9', id) AS {CLIENT_ID}", "'old' AS uf"
    )
    initialize_table(store, STATE, clients_df)
    with store.batch() as batch:
        upsert_rows(
            batch,
            STATE,
            clients_df.filter(f"{CLIENT_ID} < '00010'").replace("old", "new"),
        )
    assert store.buckets(STATE.settled) == 4 and store.folders(STATE.recent)
    return store


def test_load_does_not_shuffle_state(spark, clients):
    staged_df = conform_to_schema(
        create_input_df(spark, "report_rows", load("job", 1, client("1"))),
        SNAPSHOTS.schema,
    ).fillna(1)
    with clients.batch() as batch:
        assert_not_shuffled(replay_on_state(batch, staged_df, loads=1, rows=1))


def test_compaction_does_not_shuffle_state(clients, monkeypatch):
    writes = []
    monkeypatch.setattr(Batch, "release", lambda *args: None)
    monkeypatch.setattr(
        Batch,
        "replace_bucketed",
        lambda _, table, df, num_buckets: writes.append((df, num_buckets)),
    )
    compact_tables(clients)
    ((df, num_buckets),) = writes
    assert_not_shuffled(df.repartition(num_buckets, CLIENT_ID))


def test_upsert_exceeding_bucket_capacity_repartitions_into_new_buckets(
    spark, store, monkeypatch
):
    initialize_table(store, NOTES, notes(spark, {0: "old", 1000: "old"}))
    writes = []
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 100)
    monkeypatch.setattr(
        Batch,
        "replace_bucketed",
        lambda _, table, df, num_buckets: writes.append((df, num_buckets)),
    )
    with store.batch() as batch:
        upsert_rows(batch, NOTES, notes(spark, dict.fromkeys(range(700), "new")), 700)
    ((df, num_buckets),) = writes
    actual = collect_sorted_rows(
        df.selectExpr("id", "note", "spark_partition_id() = pmod(hash(id), 8)")
    )
    assert num_buckets == 8 and actual == [
        *((key, "new", True) for key in range(700)),
        (1000, "old", True),
    ]


def test_initialize_state_shuffles_once_before_deriving_columns(
    spark, store, monkeypatch
):
    writes = []
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 2)
    monkeypatch.setattr(
        Batch,
        "replace_bucketed",
        lambda _, table, df, num_buckets: writes.append((df, num_buckets)),
    )
    initialize_state(
        store,
        create_input_df(
            spark, "client_state", [client(str(n), tpv_m0=str(n)) for n in range(5)]
        ),
    )
    ((df, num_buckets),) = writes
    plan = (
        df.repartition(num_buckets, CLIENT_ID)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Exchange") == 1 and "Generate" not in plan.partition("Exchange")[2]
    )
    assert collect_sorted_rows(df, CLIENT_ID, "total_tpv") == [
        (str(n), n) for n in range(5)
    ]


def test_bucketed_table_supports_self_union(clients):
    first_df, second_df = (
        clients.read(STATE.settled).select(CLIENT_ID) for _ in range(2)
    )
    assert first_df.union(second_df).distinct().count() == 8_000


def test_exact_id_lookup_prunes_to_one_bucket(spark, clients):
    matches_df = find_exact_matches(
        read_current_rows(clients, STATE), spark.sql("SELECT '00002-9' AS documento")
    )
    assert all(
        "SelectedBucketsCount: 1 out of 4" in path[-1]
        for path in get_bucketed_scan_paths(matches_df)
    )
    assert collect_sorted_rows(matches_df, "uf") == [("new",)]


def test_digit_lookup_is_pushed_down_and_bloom_filters_skip_row_groups(
    spark, clients, capsys
):
    matches_df = find_digit_matches(
        read_with_search_keys(clients, STATE), spark.sql("SELECT '080009' AS documento")
    )
    matches_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(f"EqualTo({ID_DIGITS},080009)") == 2 and not re.search(
        "(?i)regexp|rlike", plan
    )
    assert collect_sorted_rows(matches_df, CLIENT_ID) == [("08000-9",)]

    def count_scanned_rows(digits: str) -> int:
        filtered_df = (
            clients.read(STATE.settled)
            .filter(f"{ID_DIGITS} = '{digits}'")
            .select(ID_DIGITS)
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # Both values are within every bucket's min/max range, so only a Bloom filter can skip row groups.
    assert count_scanned_rows("080019") == 0 < count_scanned_rows("080009") < 2_500


def test_small_upserts_write_only_changed_rows_until_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(merge, "REWRITE_SHARE", 100)
    initialize_table(store, NOTES, notes(spark, dict.fromkeys(range(5), "old")))
    initialize_table(store, NOTES, notes(spark, {9: "ignored"}))
    base_folders = store.folders(NOTES.settled)
    for changes in ({1: "a"}, {5: "b"}, {1: "c"}):
        with store.batch() as batch:
            upsert_rows(batch, NOTES, notes(spark, changes))
    expected = list(enumerate(["old", "c", "old", "old", "old", "b"]))
    assert (store.folders(NOTES.settled), store.read(NOTES.recent).count()) == (
        base_folders,
        3,
    )
    assert collect_sorted_rows(read_current_rows(store, NOTES)) == expected
    compact_tables(store, NOTES)
    assert (
        collect_sorted_rows(store.read(NOTES.settled)),
        store.folders(NOTES.recent),
    ) == (expected, [])


def test_upsert_sequence_matches_dict_updates(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 100)
    rng = random.Random(3)
    expected = {}
    bucket_counts = []
    for batch_no, batch_size in enumerate([1, 120, 2, 1, 3, 700, 1, 2]):
        changes = dict.fromkeys(rng.sample(range(800), batch_size), f"turn {batch_no}")
        with store.batch() as batch:
            upsert_rows(batch, NOTES, notes(spark, changes), batch_size)
        expected |= changes
        bucket_counts.append(store.buckets(NOTES.settled))
        assert dict(collect_sorted_rows(read_current_rows(store, NOTES))) == expected
        assert read_current_rows(store, NOTES).groupBy("id").count().filter(
            "count = 1"
        ).count() == len(expected)
    assert bucket_counts == [1, 2, 2, 2, 2, 8, 8, 8]
    files = list(
        Path(store.path(NOTES.settled, *store.folders(NOTES.settled))).glob("*.parquet")
    )
    keys_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
    assert len(files) == 8 and all(keys == sorted(keys) for keys in keys_per_file)


def test_load_runs_bounded_number_of_spark_jobs_without_extra_actions(
    spark, store, monkeypatch
):
    def count_spark_jobs(job_group: str, num_loads: int) -> int:
        rows = [
            row
            for n in range(num_loads)
            for row in load(f"{job_group}-{n}", 1, *[client(str(n))] * 20, {})
        ]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        load_reports(
            Store(spark, f"{store.root}/{job_group}"),
            create_input_df(spark, "report_rows", rows),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    for action in ("count", "collect", "isEmpty"):
        monkeypatch.setattr(
            type(spark.range(1)),
            action,
            lambda *_: pytest.fail("a job ran just for an answer"),
        )
    assert 0 < count_spark_jobs("one", 1) == count_spark_jobs("many", 30) <= 20
