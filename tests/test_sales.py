"""Tests for sales queries with no SQL equivalent: approximations, models, connected components and profile scores."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientbook.layout import CLIENT_ID, CONSULTANT_ID, PARTNER_ID, REPORT_DATE
from clientbook.operators import groups, models, monthly, portfolio
from clientbook.operators.merge import latest_per_client
from clientbook.operators.scoring import WEIGHTS, profile_scores
from clientbook.plans import sales
from clientbook.sources.tables import read_reports, table_path
from tests import brute_force
from tests.builders import client, create_input_df, collect_sorted_rows


def area_under_roc(scored_df) -> float:
    test_rows = collect_sorted_rows(
        scored_df.filter("split = 'test'"), "score", "label"
    )
    positives, negatives = (
        [score for score, label in test_rows if label == target_label]
        for target_label in (1, 0)
    )
    assert min(len(positives), len(negatives)) >= 50
    u_statistic = (
        sum(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def test_distinct_client_estimates_are_within_tolerance(spark, medium_dir):
    client_ids_by_group = defaultdict(list)
    for row in pq.read_table(
        table_path(medium_dir, "report_rows"),
        columns=[CLIENT_ID, PARTNER_ID, REPORT_DATE],
    ).to_pylist():
        client_id = brute_force.tax_id(row[CLIENT_ID])
        partner_id = brute_force.tax_id(row[PARTNER_ID])
        report_time = brute_force.time(row[REPORT_DATE])
        if client_id and report_time:
            for group in (
                ("month", partner_id, report_time.date().replace(day=1)),
                ("partner", partner_id, None),
                ("all", None, None),
            ):
                client_ids_by_group[group].append(client_id)
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(sales.approx_distinct_clients(spark, medium_dir))
    }
    assert estimates.keys() == client_ids_by_group.keys()
    for group, (row_count, estimate) in estimates.items():
        exact_count = len(set(client_ids_by_group[group]))
        assert row_count == len(client_ids_by_group[group]) and abs(
            estimate - exact_count
        ) <= max(3, 0.05 * exact_count)


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    reports_df = spark.range(300_000).selectExpr(
        f"CAST(id AS string) AS {CLIENT_ID}",
        f"CAST(id % 2 AS string) AS {PARTNER_ID}",
        f"'1/2/26' AS {REPORT_DATE}",
    )
    for row_count, estimate in collect_sorted_rows(
        monthly.distinct_client_estimates(reports_df), "row_count", "clients_estimate"
    ):
        assert estimate == pytest.approx(row_count, rel=0.03)
    amount_exprs = [
        f"CAST(id - 100000 AS string) AS {name}" for name in monthly.MONTHLY_AMOUNTS
    ]
    month_end_df = spark.range(300_001).selectExpr(
        "DATE '2026-02-01' AS month_start", *amount_exprs
    )
    for row in collect_sorted_rows(
        monthly.amount_quantiles(month_end_df), "clients", "p50", "p90", "p99"
    ):
        assert row == pytest.approx((200_000, 100_000, 180_000, 198_000), abs=100)


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir):
    month_end_rows = sales.client_month_end(spark, medium_dir).collect()
    quantiles = sales.approx_amount_quantiles(spark, medium_dir).collect()
    assert len(quantiles) == len(
        {
            (row.month_start, name)
            for row in month_end_rows
            for name in monthly.MONTHLY_AMOUNTS
            if row[name] > 0
        }
    )
    for group in quantiles:
        values = sorted(
            row[group.measure]
            for row in month_end_rows
            if row.month_start == group.month_start and row[group.measure] > 0
        )
        assert group.clients == len(values)
        for name, probability in monthly.QUANTILES.items():
            ranks = [
                rank
                for rank, value in enumerate(values, start=1)
                if value == group[name]
            ]
            assert (
                min(abs(rank - probability * len(values)) for rank in ranks)
                <= 0.005 * len(values) + 1
            )


def test_terminal_propensity_meets_auc_threshold_without_label_leakage(
    spark, medium_dir
):
    scored_df = sales.terminal_propensity_model(spark, medium_dir)
    assert area_under_roc(scored_df) >= 0.70
    clients_df = latest_per_client(read_reports(spark, medium_dir))
    masked_label = F.when(
        ~F.col(CLIENT_ID).rlike("[012]$"), F.col("fl_propensao_c6pay")
    )
    masked_scored_df = models.terminal_propensity(
        clients_df.withColumn("fl_propensao_c6pay", masked_label)
    )
    assert dict(
        collect_sorted_rows(masked_scored_df, CLIENT_ID, "score")
    ) == pytest.approx(dict(collect_sorted_rows(scored_df, CLIENT_ID, "score")))


def test_forecast_meets_auc_threshold_without_lookahead_bias(spark, medium_dir):
    def collect_scores_through_february(df) -> dict:
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                df.filter("month_start <= '2026-02-01'"),
                CLIENT_ID,
                "month_start",
                "score",
            )
        }

    scored_df = sales.qualification_forecast(spark, medium_dir)
    assert area_under_roc(scored_df) >= 0.75
    point_in_time_df = monthly.get_month_end_rows(
        read_reports(spark, medium_dir)
    ).filter("month_start <= '2026-02-01'")
    backtest_df = models.qualification_forecast(point_in_time_df, date(2026, 2, 1))
    assert collect_scores_through_february(backtest_df) == pytest.approx(
        collect_scores_through_february(scored_df)
    )


def test_forecast_labels_come_from_next_calendar_month(spark, odd_dir):
    qualified = {
        row[:2]: int(row[2])
        for row in collect_sorted_rows(
            sales.client_month_end(spark, odd_dir),
            CLIENT_ID,
            "month_start",
            "qualified",
        )
    }
    forecast = collect_sorted_rows(sales.qualification_forecast(spark, odd_dir))
    assert [row[:2] for row in forecast] == list(qualified)
    for client_id, month, split, label, score in forecast:
        assert label == qualified.get(
            (client_id, date(month.year + month.month // 12, month.month % 12 + 1, 1))
        )
        assert split == (
            "unlabelled"
            if label is None
            else "train" if month < date(2026, 2, 1) else "test"
        )
        assert 0 <= score <= 1


def test_single_class_training_set_falls_back_to_base_rate(spark):
    clients = [
        client("13", fl_propensao_c6pay="1"),
        client("10", fl_propensao_c6pay="0"),
        client("14", fl_propensao_c6pay="2"),
    ]
    assert collect_sorted_rows(
        models.terminal_propensity(create_input_df(spark, "client_state", clients))
    ) == [
        ("10", "test", 0, 2 / 3),
        ("13", "train", 1, 2 / 3),
        ("14", "unlabelled", None, 2 / 3),
    ]


def test_connected_components_merges_chain_and_star_graphs_across_chunks(
    spark, monkeypatch
):
    chain_edges = [(f"chain-{n:04d}", f"chain-{n + 1:04d}") for n in range(600)]
    star_edges = [("star-hub", f"star-{n}") for n in range(600)]
    edges = (
        chain_edges
        + star_edges
        + [("pair-a", "pair-b"), ("pair-b", "pair-a"), ("loop-a", "loop-a")]
    )
    random.Random(1).shuffle(edges)
    monkeypatch.setattr(groups, "EDGES_PER_MERGE", 40)
    node_roots = collect_sorted_rows(
        groups.connected_components(spark.createDataFrame(edges, "a string, b string"))
    )
    assert len(node_roots) == 601 + 601 + 2
    assert len({root for _, root in node_roots}) == 3
    assert all(node.split("-")[0] == root.split("-")[0] for node, root in node_roots)


def test_worklist_returns_top_ten_clients_with_total_candidate_count(spark):
    clients = [
        client(f"{n:02d}", vl_cash_in_mtd=str(n // 2 * 100), **{CONSULTANT_ID: "7"})
        for n in range(14)
    ]
    worklist_df = portfolio.consultant_worklist(
        portfolio.next_tier_opportunities(
            create_input_df(spark, "client_state", clients)
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(worklist_df, "position", CLIENT_ID, "candidates")
    ] == [(f"{n:02d}", 14) for n in (12, 13, 10, 11, 8, 9, 6, 7, 4, 5)]


def test_terminal_qualifies_within_ninety_days_of_installation(spark):
    qualifying_fields = dict(
        tipo_pessoa="PJ",
        status_cc="LIBERADA",
        tpv_m0="5.000,00",
        tpv_m1="4999.99",
        dt_install_maq="02/12/2025",
    )
    overrides = [
        {},
        {"dt_cancelamento_maq": "-"},
        {"dt_install_maq": "01/12/2025"},
        {"tpv_m2": "5000"},
        {"dt_cancelamento_maq": "1/1/26"},
    ]
    clients_df = create_input_df(
        spark,
        "client_state",
        [
            client(str(n), **qualifying_fields | override)
            for n, override in enumerate(overrides)
        ],
    )
    assert collect_sorted_rows(
        portfolio.terminal_qualification(clients_df, date(2026, 3, 2)),
        CLIENT_ID,
        "total",
    ) == [("0", 2), ("1", 2)]


def test_each_profile_metric_responds_only_to_its_own_inputs(spark):
    inputs_by_metric = {
        "metrica_ativacao": {"chaves_pix_forte": "CNPJ"},
        "metrica_progresso": {"faixa_cash_in": "2", "limite_cartao": "1000"},
        "metrica_urgencia": {"ja_pago_comiss": "100", "limite_cartao": "1000.01"},
        "metrica_financeiro": {"vl_cash_in_mtd": "50000", "limite_cartao": "6000"},
        "metrica_intencao": {"fl_propensao_c6pay": "1"},
        "nothing": {},
    }
    scored_df = profile_scores(
        create_input_df(
            spark,
            "client_state",
            [client(name, **fields) for name, fields in inputs_by_metric.items()],
        )
    )
    rows = {row[CLIENT_ID]: row for row in scored_df.collect()}
    for name, row in rows.items():
        assert [metric for metric in WEIGHTS if row[metric] > 0] == [name] * (
            name in WEIGHTS
        )
    assert [rows[name].nivel_cartao for name in inputs_by_metric][:4] == [
        "Sem Cartao",
        "Baixo",
        "Medio",
        "Alto",
    ]
    assert (rows["metrica_urgencia"].rank, rows["nothing"].rank) == (1, 6)


def test_profile_scores_stay_in_range_and_rank_every_client(spark, odd_dir):
    ranked = collect_sorted_rows(
        sales.profile_score(spark, odd_dir), "rank", "score_perfil", *WEIGHTS
    )
    assert [row[0] for row in ranked] == list(
        range(1, latest_per_client(read_reports(spark, odd_dir)).count() + 1)
    )
    assert [row[1] for row in ranked] == sorted(
        (row[1] for row in ranked), reverse=True
    )
    assert all(0 <= value <= 1 for row in ranked for value in row[1:])
