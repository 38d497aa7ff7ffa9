"""Small synthetic test tables with nulls, ties, orphaned foreign keys and malformed text."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime

from clientbook.layout import AMOUNT_COLUMNS, CLIENT_ID, REGISTRY_FIELDS, SOURCE_COLUMNS
from tests import brute_force
from tests.builders import OLD_LAYOUT_COLUMNS, at, client_sheet, upload, workbook

COMPANIES = [f"{n:02d}345678000190" for n in range(24)]
HOT_CLIENT = COMPANIES[1]
TAX_IDS = [
    *COMPANIES,
    *[HOT_CLIENT] * 16,
    "12345678901",
    "02.345.678/0001-90",
    "3345678000190.0",
    "isento",
    None,
]
JOBS = [f"job-{letter}" for letter in "abcdefghijkl"]
FILES = [f"file-{n}" for n in range(12)]
TIMES = [
    at(1),
    at(1),
    at(2),
    at(2.5),
    datetime(2025, 10, 3),
    datetime(2025, 10, 15),
    datetime(2025, 9, 1),
]

BLANKS = [None, None, "", " ", " \t", "nan", "NaT", " <NA> ", "NULL", "None"]
NUMBERS = [
    "0",
    "0.0",
    "1",
    "4999.99",
    "5000",
    "5.000",
    "R$ 1.234,56",
    "1,234.56",
    "2.675",
    "12,5",
    "60000.00",
]
NUMBERS += [
    "-0.001",
    "-350",
    "1.234.567",
    "150,00-",
    "-",
    ".5",
    "7.",
    " 8000 ",
    "1e3",
    "N/D",
]
FLAGS = ["0", "1", "1", "1.0", "1,00", "2", "sim"]
TIERS = ["0", "0", "0", "1", "1.0", "2,5", "3", "4", "-1", "-2.5", "?"]
DATES = [
    "2026-01-01",
    "2025-02-01 00:00:01",
    "2025-01-31T00:00",
    "5/1/26",
    "31/12/2025 23:59",
    "15.1.2026",
    "46023.5",
]
DATES += [
    "4-11-2018",
    "31/02/2026",
    "2026-1-5",
    "1/2-2026",
    "123456",
    "sem data",
    "01/01/2026 24:00",
]
REPORT_DATES = [
    "2025-12-31",
    "2026-01-15 00:00:00",
    "15/01/2026",
    "31/01/26",
    "2026-02-01",
    "46054",
    "2026-03-02T10:30",
]
TEXTS = [
    "São Paulo",
    "SAO  PAULO",
    "São Paulo.",
    "Nº 2",
    "S/A",
    'a|b\\c "d",\ne',
    "\\N",
    " 7.00\n",
    "✔",
    "-",
]

_CHOICES = {
    "cd_cpf_cnpj_cliente": TAX_IDS,
    "cd_cpf_cnpj_parceiro": ["11.111.111/0001-11", "11111111000111", "222", "***"],
    "cd_cpf_cnpj_consultor": ["333", "333.0", "444"],
    "data_base": REPORT_DATES * 12 + ["sem data", "31/02/2026"],
    "tipo_pessoa": ["PJ", " PJ", "PJ", "pj"],
    "status_cc": ["LIBERADA", "LIBERADA ", "LIBERADA", "ENCERRADA"],
    "status_proposta_sf_pay": [
        "EM ANALISE C6 | AGUARDANDO APROVACAO DO CLIENTE\n",
        "EM ANALISE C6",
        *[None] * 5,
    ],
    "chaves_pix_forte": ["cnpj, email", "TELEFONE", "-", "'-"],
    "telefone_master": [f"(30) 9000-00{n:02d}" for n in range(25)]
    + ["3090000001.0", "12345"],
    "email": [f"loja{n}@correio.example" for n in range(25)]
    + ["LOJA1@CORREIO.EXAMPLE", "sem email"],
}


def _get_column_choices(column: str) -> list[str | None]:
    if column in _CHOICES:
        return _CHOICES[column]
    if column in AMOUNT_COLUMNS or column.startswith("qtd_"):
        return NUMBERS
    if column.startswith("fl_") or column == "c6pay_ativa_30":
        return FLAGS
    return (
        TIERS
        if column.startswith("faixa_")
        else DATES if column.startswith("dt_") else TEXTS
    )


def _generate_raw_row(rng: random.Random, blank: bool = False) -> dict:
    def generate_cell(column: str) -> str | None:
        blank_probability = 0.05 if column in SOURCE_COLUMNS[:2] else 0.2
        return rng.choice(
            BLANKS
            if blank or rng.random() < blank_probability
            else _get_column_choices(column)
        )

    return {column: generate_cell(column) for column in SOURCE_COLUMNS}


def _rows(
    rng: random.Random,
    key: str,
    keys: list,
    non_null_columns: str = "",
    **choices: list,
) -> list[dict]:
    def sample_value(column: str) -> object:
        return (
            None
            if column not in non_null_columns.split() and rng.random() < 0.2
            else rng.choice(choices[column])
        )

    return [
        {key: value, **{column: sample_value(column) for column in choices}}
        for value in keys
    ]


def _generate_report_rows(rng: random.Random) -> list[dict]:
    rows = []
    for job_index, job_id in enumerate(JOBS):
        blank_count = (0, 1, 0, 2)[job_index % 4]
        for row_no in range(20):
            metadata = {
                "etl_job_id": job_id,
                "row_no": row_no,
                "loaded_at": at(job_index * 7 % 5 + rng.choice([0, 0, 0.5])),
            }
            rows.append(metadata | _generate_raw_row(rng, blank=row_no < blank_count))
    blank_row = {
        "etl_job_id": "job-blank",
        "row_no": 0,
        "loaded_at": at(1),
        CLIENT_ID: "***",
    }
    missing_id_row = {
        "etl_job_id": "job/odd name=%",
        "row_no": 5,
        "loaded_at": at(1),
        "uf": "SP",
    }
    return [*rows, blank_row, missing_id_row]


def _generate_uploads(rng: random.Random) -> list[dict]:
    def build_sheet(
        row_count: int,
        blank_indices: tuple[int, ...] = (),
        columns: tuple[str, ...] = SOURCE_COLUMNS,
    ) -> list[list]:
        extras = {"Observação": "x", "total_tpv": "999"}
        return client_sheet(
            *(
                {} if i in blank_indices else _generate_raw_row(rng) | extras
                for i in range(row_count)
            ),
            columns=columns,
        )

    shuffled_columns = tuple(
        rng.sample(
            [*SOURCE_COLUMNS, "Observação", "total_tpv"], len(SOURCE_COLUMNS) + 2
        )
    )
    duplicate_content = workbook({"Visão Cliente": build_sheet(6)})
    files = [
        (duplicate_content, "carteira 01.02.26.xlsx"),
        (duplicate_content, "copia 01.02.26 (02.02.26).xlsx"),
        (duplicate_content, "carteira 21.02.2026.xlsx"),
        (
            workbook(
                {
                    "Leia-me": [["x"]],
                    "Visão Cliente": build_sheet(21, (3, 20), shuffled_columns),
                }
            ),
            "31.02.26 ou 01.02.26.xlsx",
        ),
        (
            workbook(
                {
                    "Dados": build_sheet(3),
                    " VISAO  CLIENTE": build_sheet(2),
                    "visão cliente": build_sheet(4),
                }
            ),
            "sem data.xlsx",
        ),
        (
            workbook(
                {
                    "Visão do cliente A": build_sheet(3),
                    "Visão do cliente B": build_sheet(1),
                }
            ),
            "x15.01.26.xlsx",
        ),
        (workbook({"Visão Cliente": build_sheet(10, (0,))}), "furada 15.01.26.xlsx"),
        (workbook({"Visão Cliente": build_sheet(0)}), "vazia.xlsx"),
        (workbook({"Visão Cliente": []}), "em branco.xlsx"),
        (
            workbook({"Visão Cliente": build_sheet(3, columns=SOURCE_COLUMNS[2:])}),
            "incompleta.xlsx",
        ),
        (
            workbook(
                {"Visão Cliente": build_sheet(3, columns=(*SOURCE_COLUMNS, "Uf "))}
            ),
            "duplicada.xlsx",
        ),
        (workbook({"Planilha1": build_sheet(2)}), "outra.xlsx"),
        (duplicate_content[:-40], "cortada.xlsx"),
        (b"", "nada.xlsx"),
        (workbook({"Visão Cliente": build_sheet(5)}), "conhecida 05.01.26.xlsx"),
    ]
    return [
        upload(upload_no, content, name, day=1 + upload_no * 5 % 7)
        for upload_no, (content, name) in enumerate(files, start=1)
    ]


def _generate_reply_bodies(rng: random.Random) -> list[str]:
    def generate_record() -> dict:
        text_fields = {
            name: rng.choice([*TEXTS, "", "0", None])
            for name in ("razao_social", "uf", "municipio", "porte")
        }
        numeric_fields = {
            "capital_social": rng.choice([0, 0.0, 1000, 25000000.0, False]),
            "situacao_cadastral": 2,
        }
        return {
            "socios": [{"uf": "XX", "idade": 30}],
            "cnae_fiscal_descricao": 'x": 5, {',
            **text_fields,
            **numeric_fields,
        }

    valid_bodies = [
        json.dumps(generate_record(), ensure_ascii=bool(n % 2)) for n in range(20)
    ]
    return [
        *valid_bodies,
        "{}",
        "[]",
        "",
        valid_bodies[0][:-9],
        valid_bodies[1][:-1],
        "{'uf': 'SP'}",
        '{"uf": "SP"} x',
        '[{"uf": "SP"}]',
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    stored_ids = [
        *COMPANIES[:12],
        "01.345.678/0001-90",
        "20.345.678/0001-90",
        "20345678/000190",
        "20345678000190 ",
    ]
    state = [
        brute_force.clean_row(_generate_raw_row(rng))
        | {CLIENT_ID: tax_id}
        | {name: rng.choice(TIERS) for name in OLD_LAYOUT_COLUMNS}
        for tax_id in [*stored_ids, "sem id", None]
    ]
    uploads = _generate_uploads(rng)
    catalog = _rows(
        rng,
        "id",
        FILES[1:],
        "file_date",
        file_date=[date(2026, 2, n) for n in (1, 2, 9)],
        downloaded_at=TIMES,
    )
    catalog = [
        row | {"hash_sha256": f"hash-{row['id']}", "filename": f"{row['id']}.xlsx"}
        for row in catalog
    ]
    catalog[0] |= {
        "file_date": date(2026, 1, 5),
        "hash_sha256": hashlib.sha256(uploads[-1]["content"]).hexdigest(),
    }
    replies = _rows(
        rng,
        "reply_id",
        list(range(60)),
        "cnpj fetched_at",
        cnpj=COMPANIES[:20],
        fetched_at=TIMES,
        http_status=[200] * 9 + [404],
        body=_generate_reply_bodies(rng),
    )
    metadata = [
        json.dumps(
            {"job_id": job_id, "file_date": file_date, "schema_version": version}
        )
        for job_id in ("a", " a", "", None)
        for file_date in ("2026-02-01", "", None)
        for version in ("v2", "")
    ]
    signals = _rows(
        rng,
        "signal_id",
        list(range(90)),
        "raised_at event_type severity",
        raised_at=TIMES,
        event_type=["ETL_DEAD", "HASH_REPEAT"],
        severity=["WARNING", "CRITICAL"],
        message=TEXTS,
        metadata=[
            *metadata,
            "{}",
            "",
            '{"job_id": "cut',
            '{"job_id": "b", ',
            "{'job_id': 'c'}",
            "[1]",
        ],
    )
    headers = [
        "Total de Contas Abertas",
        "TOTAL DE  CONTAS ABERTAS:",
        "Contas Qualificadas",
        "% Contas Qualificadas",
    ]
    return {
        "report_rows": _generate_report_rows(rng),
        "report_uploads": uploads,
        "client_state": state,
        "file_catalog": catalog,
        "registry_replies": replies + replies[:9],
        "alert_signals": signals + signals[:9],
        "summary_cells": [
            {
                "file_id": file_id,
                "sheet_name": sheet_name,
                "row_no": row_no,
                "col_no": col_no,
                "header": header,
            }
            | {"cell_text": rng.choice([*NUMBERS, "12 contas", None])}
            for file_id in FILES
            for sheet_name in rng.sample(
                ["Abertura", " ABERTURA", "Abertura 2", "Relacionamento"], 2
            )
            for col_no, header in enumerate(
                rng.sample([*headers, "Máquinas Vendidas Relacionamento", None], 4)
            )
            for row_no in range(2)
        ],
        "change_history": _rows(
            rng,
            "id",
            rng.sample(range(1000), 700),
            "documento etl_job_id change_type",
            documento=[*stored_ids, *[HOT_CLIENT] * 70, "999"],
            etl_job_id=JOBS,
            file_id=FILES,
            change_type=["UPDATE"] * 150 + ["INSERT", "update"],
            field_name=["uf", "cidade", "tpv_m0", "data_base", "total_tpv"],
            old_value=TEXTS,
            new_value=TEXTS,
            changed_at=TIMES,
        ),
        "load_runs": _rows(
            rng,
            "id",
            [*JOBS[1:], "job-blank", *(f"old-{n}" for n in range(50))],
            "file_id status triggered_by",
            file_id=FILES,
            status=[
                "DONE",
                "DONE",
                "DONE",
                "DONE",
                "done",
                "DEAD",
                "QUEUED",
                "RUNNING",
                "RETRYING",
            ],
            triggered_by=["scheduler"],
            started_at=[*TIMES, None, None, None],
            finished_at=TIMES,
            rows_total=[0, 10],
        ),
        "load_steps": _rows(
            rng,
            "id",
            [f"step-{n}" for n in range(90)],
            "job_id step_name status",
            job_id=[*JOBS, "job-blank", "old-1", "gone"],
            step_name=[
                "extract",
                "extract",
                "clean",
                "enrich",
                "stage",
                "upsert",
                "upsert",
                "UPSERT",
            ],
            status=["DONE", "DONE", "FAILED", "RUNNING"],
            started_at=[*TIMES, None],
            finished_at=[*TIMES, None, None],
        ),
        "lookup_requests": _rows(
            rng,
            "request_id",
            list(range(400)),
            "requested_at endpoint",
            requested_at=TIMES,
            endpoint=[
                "current",
                "current",
                "timeline",
                "changes",
                "registry",
                "Current",
            ],
            documento=[*TAX_IDS, *["20345678000190"] * 8],
            page_limit=[1, 2, 2, 7, 500, 0, 501],
            page_offset=[0, 0, 0, 1, 2, 30, 499, -1, 2**31 - 1],
        ),
        "registry_cache": _rows(
            rng,
            "cnpj",
            [*COMPANIES[4:], "12345678901", "01.345.678/0001-90"],
            **dict.fromkeys(REGISTRY_FIELDS, [*TEXTS, ""])
            | {"situacao_cadastral": ["2", "2", "NAO_ENCONTRADO"]},
            last_checked_at=[
                at(1),
                datetime(2026, 3, 2),
                datetime(2026, 3, 1, 23, 59, 59),
            ],
        ),
    }
