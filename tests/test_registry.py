"""Tests for registry response parsing and company verification."""

from __future__ import annotations

import json
from datetime import datetime

from clientbook.jobs.merge import read_current_rows
from clientbook.jobs.registry import refresh_registry, verify_companies
from clientbook.jobs.tables import ALERTS, DIVERGENCES, REGISTRY_CACHE, VERIFIED_CLIENTS
from clientbook.operators.registry import (
    find_due_companies,
    assign_batches,
    parse_responses,
)
from tests.builders import at, client, create_input_df, load, collect_sorted_rows

# Synthetic company IDs (CNPJs).
FOUND, MISSED, SILENT, OTHER = (str(digit) * 14 for digit in range(1, 5))


def make_reply(reply_id: int, cnpj: str, body: str | None, status: int = 200) -> dict:
    return {
        "reply_id": reply_id,
        "cnpj": cnpj,
        "fetched_at": at(1),
        "http_status": status,
        "body": body,
    }


def parse_share_capital(spark, bodies) -> list[str | None]:
    responses_df = create_input_df(
        spark,
        "registry_replies",
        [make_reply(i, FOUND, body) for i, body in enumerate(bodies)],
    )
    return [
        capital
        for _, capital in collect_sorted_rows(
            parse_responses(responses_df), "reply_id", "capital_social"
        )
    ]


def test_parsing_preserves_number_format_and_maps_falsy_values_to_empty_string(spark):
    numeric_cases = {
        value: value
        for value in (
            "1000",
            "25000000.0",
            "1.50",
            "-0.5",
            "1E+3",
            "12345678901234567890123",
        )
    }
    falsy_cases = dict.fromkeys(
        ("0", "0.0", "-0", "0e5", "false", "null", '""', "[ ]", "{}"), ""
    )
    string_cases = {'"0"': "0", r'"a\\"': "a\\", r'" é\": 0, "': ' é": 0, '}
    cases = numeric_cases | falsy_cases | string_cases
    bodies = [
        f'{{"x": [1, {{"capital_social": 7}}, true, "f\\"9"], "capital_social" : {value} }}'
        for value in cases
    ]
    assert parse_share_capital(spark, bodies) == list(cases.values())


def test_only_single_valid_json_object_counts_as_found(spark):
    # Intentionally malformed response bodies.
    malformed_bodies = [
        '{"capital_social": 5',
        '{"capital_social": 5}}',
        "{} {}",
        "{}, {}",
        '{"a": 01}',
        "{1: 2}",
        '{"a": 1,}',
        "5",
    ]
    assert parse_share_capital(
        spark, [*malformed_bodies, '{"a": {"b": 1}', '{"a": NaN}', " {}\n"]
    ) == [None] * 10 + [""]


def test_large_response_body_is_fully_parsed(spark):
    body = json.dumps(
        {
            "socios": [{"nome": 'x\\"' * 30, "idade": n} for n in range(5000)],
            "nota": '"' * 10**5,
            "capital_social": 9.0,
        }
    )
    assert parse_share_capital(spark, [body]) == ["9.0"]


def test_all_due_companies_are_assigned_to_batches(spark):
    reports_df = create_input_df(
        spark, "report_rows", load("job", 1, *(client(f"{n:014d}") for n in range(601)))
    )
    batches_df = assign_batches(
        find_due_companies(
            reports_df, create_input_df(spark, "registry_cache", []), at(1)
        )
    )
    assert collect_sorted_rows(batches_df.groupBy("batch_no").count()) == [
        (1, 300),
        (2, 300),
        (3, 1),
    ]


def test_refresh_preserves_earlier_fields_on_not_found_and_is_idempotent(spark, store):
    responses_df = create_input_df(
        spark,
        "registry_replies",
        [make_reply(2, FOUND, None, 404), make_reply(1, FOUND, '{"uf": "SP"}')],
    )
    first_result = collect_sorted_rows(refresh_registry(store, responses_df))
    assert collect_sorted_rows(refresh_registry(store, responses_df)) == first_result
    assert collect_sorted_rows(
        read_current_rows(store, REGISTRY_CACHE), "uf", "situacao_cadastral"
    ) == [("SP", "NAO_ENCONTRADO")]


def test_verify_companies_records_results_only_once(spark, store):
    bank_fields = dict(
        nome_cliente="Loja Um Ltda.",
        uf="SP",
        cidade="São Paulo",
        ramo_atuacao="Padaria",
    )
    body = json.dumps(
        dict(
            razao_social="OUTRA",
            uf="RJ",
            municipio="NITEROI",
            cnae_fiscal_descricao="PADARIA",
        )
    )
    reports_df = create_input_df(
        spark,
        "report_rows",
        load(
            "job",
            1,
            *(client(cnpj, **bank_fields) for cnpj in (FOUND, MISSED, SILENT, OTHER)),
        ),
    )
    responses = [
        make_reply(1, FOUND, body),
        make_reply(2, MISSED, None, 404),
        make_reply(3, OTHER, body),
        make_reply(4, "9" * 14, body),
    ]
    inputs = (
        store,
        reports_df,
        create_input_df(spark, "registry_replies", responses),
        datetime(2026, 6, 1),
    )

    assert collect_sorted_rows(
        verify_companies(*inputs), "cnpj", "outcome", "divergences"
    ) == [
        (FOUND, "FOUND", 3),
        (MISSED, "NAO_ENCONTRADO", 0),
        (SILENT, "PENDING", 0),
        (OTHER, "FOUND", 3),
    ]
    # The responses are stale, so the companies are due again, but processed responses must not be reused.
    assert (
        collect_sorted_rows(verify_companies(*inputs), "outcome") == [("PENDING",)] * 4
    )

    assert collect_sorted_rows(read_current_rows(store, REGISTRY_CACHE), "cnpj") == [
        (FOUND,),
        (MISSED,),
        (OTHER,),
    ]
    assert (
        collect_sorted_rows(read_current_rows(store, VERIFIED_CLIENTS), "uf", "rf_uf")
        == [("SP", "RJ")] * 2
    )
    assert store.read(DIVERGENCES).count() == 6
    ((severity, count, message),) = collect_sorted_rows(
        read_current_rows(store, ALERTS), "severity", "occurrences", "message"
    )
    assert (severity, count, message.count("<>")) == ("WARNING", 6, 5)
