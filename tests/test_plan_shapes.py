"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clientbook.layout import CLIENT_ID
from clientbook.operators import monthly, portfolio, quality, timeline
from clientbook.operators.cleansing import clean_report, clean_all_columns
from clientbook.operators.enrichment import enrich
from clientbook.operators.merge import latest_per_client
from clientbook.plans.directory import all_queries
from clientbook.sources.tables import read_table, repartition_if_small
from tests.builders import arrow_table

ROWS_IN_GROUP = 60_000


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_clean_report_allows_column_pruning(spark, small_dir, capsys):
    clean_report(read_table(spark, small_dir, "report_rows")).select("uf").explain(
        "formatted"
    )
    assert "ReadSchema: struct<uf:string>" in capsys.readouterr().out


def test_clean_all_columns_matches_clean_report(spark, odd_dir):
    df = read_table(spark, odd_dir, "report_rows")
    assert clean_all_columns(df).dtypes == clean_report(df).dtypes
    assert clean_all_columns(df).collect() == clean_report(df).collect()


@pytest.fixture
def one_row_group(tmp_path) -> str:
    path = str(tmp_path / "small.parquet")
    row_ids = np.arange(ROWS_IN_GROUP)
    keys = pa.array(row_ids % 1000, mask=row_ids % 50 == 0)
    noise = np.random.default_rng(0).random(len(row_ids))
    pq.write_table(pa.table({"place": row_ids, "key": keys, "noise": noise}), path)
    return path


@pytest.mark.parametrize("wide", [False, True])
def test_small_reused_table_is_split_into_equal_contiguous_partitions(
    spark, one_row_group, wide
):
    repartitioned_df = repartition_if_small(
        spark.read.parquet(one_row_group),
        one_row_group,
        ["place"],
        reused=True,
        wide=wide,
    )
    row_ids_per_file = sorted(
        sorted(pq.read_table(file)["place"].to_pylist())
        for file in repartitioned_df.inputFiles()
    )
    assert repartitioned_df.columns == ["place", "key", "noise"]
    assert (
        row_ids_per_file
        == np.arange(ROWS_IN_GROUP)
        .reshape(spark.sparkContext.defaultParallelism, -1)
        .tolist()
    )


def test_small_wide_table_is_fully_read_across_all_cores_without_shuffle(
    spark, one_row_group, capsys
):
    repartitioned_df = repartition_if_small(
        spark.read.parquet(one_row_group), one_row_group, ["key"], wide=True
    )
    table = repartitioned_df.selectExpr(
        "place", "spark_partition_id() AS task"
    ).toArrow()
    assert sorted(table["place"].to_pylist()) == list(range(ROWS_IN_GROUP))
    assert len(table["task"].unique()) == spark.sparkContext.defaultParallelism

    repartitioned_df.selectExpr("hex(place) AS written").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "noise" not in plan and plan.count("hex(") == 1


def test_wide_table_is_shuffled_when_read_tasks_exceed_limit(
    spark, one_row_group, monkeypatch, capsys
):
    monkeypatch.setattr("clientbook.sources.tables._MAX_SHARES", 2)
    repartition_if_small(
        spark.read.parquet(one_row_group), one_row_group, ["key"], wide=True
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" in plan and plan.count("ReadSchema") == 1


WIDE_OPERATORS = {
    "enrich": lambda df: enrich(clean_report(quality.drop_blank_rows(df))),
    "enrich whole rows": lambda df: enrich(
        clean_all_columns(quality.drop_blank_rows(df))
    ),
    "filter on derived": lambda df: enrich(df).filter(
        "criterio_proximo = 'SPENDING' OR status_maq = 'VERIFICAR'"
    ),
    "filter on cleaned": lambda df: clean_report(df).filter("uf = 'SP'"),
    "bad rows": lambda df: quality.find_bad_rows(df, quality.row_validation_rules()),
    "timeline": lambda df: timeline.list_changes(timeline.ordered_snapshots(df)),
    "transitions": lambda df: monthly.status_transitions(
        monthly.get_month_end_rows(df)
    ),
    "worklist": lambda df: portfolio.consultant_worklist(
        portfolio.next_tier_opportunities(latest_per_client(df))
    ),
}


@pytest.mark.parametrize("name", WIDE_OPERATORS)
def test_planning_finishes_when_all_input_and_output_columns_are_renamed(
    spark, tmp_path, name
):
    table = arrow_table("report_rows", [{CLIENT_ID: "1"}])
    pq.write_table(
        table.rename_columns([f"raw_{column}" for column in table.column_names]),
        tmp_path / "rows",
    )
    result_df = WIDE_OPERATORS[name](
        spark.read.parquet(str(tmp_path / "rows")).toDF(*table.column_names)
    )
    renamed_df = result_df.toDF(*(f"c{i}" for i in range(len(result_df.columns))))
    assert (
        len(renamed_df.join(spark.range(1).selectExpr("'x' AS c0"), "c0").collect())
        == 0
    )
