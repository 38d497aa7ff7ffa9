"""Reconcile the bank's company records against responses from the public company registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import timestamp_ntz_literal
from clientbook.functions.json_text import (
    is_json_object,
    json_members,
    quote_bare_values,
)
from clientbook.functions.text import clean_tax_id, fold_text
from clientbook.layout import (
    CLIENT_ID,
    CONSULTANT_ID,
    REGISTRY_FIELDS,
    REPORT_DATE,
    texts,
)
from clientbook.operators.columns import (
    conform_to_schema,
    filter_without_pushdown,
    optimizer_barrier,
)
from clientbook.operators.skew import with_global_row_number, number_rows, top_per_key

NOT_FOUND = "NAO_ENCONTRADO"
CHECK_VALID_DAYS = 30
CHECKS_PER_RUN = 300
DIGEST_EXAMPLES = 5
DIVERGENCES_PER_PAGE = 50

# The bank's status for an open account, and the registry's statuses for a company that may no longer trade.
OPEN_ACCOUNT = "LIBERADA"
CLOSED_OR_SUSPENDED = ("BAIXADA", "BAIXADO", "SUSPENSA", "SUSPENSO")

# Maps cache fields to the registry's JSON keys where the names differ.
RESPONSE_FIELD_MAP = {
    "descricao_situacao": "descricao_situacao_cadastral",
    "cnae_descricao": "cnae_fiscal_descricao",
    "data_inicio_ativ": "data_inicio_atividade",
}

# Maps client enrichment columns to their source fields in the cache.
REGISTRY_COLUMNS = {
    "rf_razao_social": "razao_social",
    "rf_natureza_juridica": "natureza_juridica",
    "rf_capital_social": "capital_social",
    "rf_porte_empresa": "porte",
    "rf_nome_fantasia": "nome_fantasia",
    "rf_situacao_cadastral": "situacao_cadastral",
    "rf_data_inicio_ativ": "data_inicio_ativ",
    "rf_cnae_principal": "cnae_fiscal",
    "rf_uf": "uf",
    "rf_municipio": "municipio",
    "rf_email": "email",
}

# Maps the bank's columns to the cache fields they should match.
COMPARED_FIELDS = {
    "nome_cliente": "razao_social",
    "uf": "uf",
    "cidade": "municipio",
    "ramo_atuacao": "cnae_descricao",
}

# The cache tracks its latest response and latest successful response, so responses can arrive out of order.
# It also tracks which response was last compared with the bank's data.
_RESPONSE_VERSION_TYPE = "struct<fetched_at: timestamp_ntz, reply_id: bigint>"
CACHE_SCHEMA = {**texts("cnpj", *REGISTRY_FIELDS), "last_checked_at": "timestamp_ntz"}
VERSIONED_CACHE_SCHEMA = {
    **CACHE_SCHEMA,
    **dict.fromkeys(
        ("last_reply", "last_found_reply", "compared_reply"), _RESPONSE_VERSION_TYPE
    ),
    "compared_at": "timestamp_ntz",
}


def is_company_id(tax_id: Column) -> Column:
    return tax_id.rlike(r"^[0-9]{14}\z")


def is_due(as_of: datetime, ttl_days: int = CHECK_VALID_DAYS) -> Column:
    """Return whether a company was never checked or its last check is older than `ttl_days`."""
    checked_at = F.col("last_checked_at")
    return checked_at.isNull() | (
        checked_at < timestamp_ntz_literal(as_of - timedelta(days=ttl_days))
    )


def find_due_companies(
    df: DataFrame,
    cache_df: DataFrame,
    as_of: datetime,
    ttl_days: int = CHECK_VALID_DAYS,
) -> DataFrame:
    """Return reported companies with no check in the last `ttl_days`. A not-found response counts as a check."""
    companies_df = (
        df.select(clean_tax_id(F.col(CLIENT_ID)).alias("cnpj"))
        .filter(is_company_id(F.col("cnpj")))
        .distinct()
    )
    return companies_df.join(
        cache_df.select("cnpj", "last_checked_at"), "cnpj", "left"
    ).filter(is_due(as_of, ttl_days))


def assign_batches(due_df: DataFrame, batch_size: int = CHECKS_PER_RUN) -> DataFrame:
    """Assign all due companies, in `cnpj` order, to numbered batches that respect the registry's rate limit."""
    numbered_df = with_global_row_number(due_df, ["cnpj"])
    return numbered_df.select(
        *due_df.columns,
        F.expr(f"(position - 1) div {batch_size} + 1").alias("batch_no"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Flatten responses into the 13 registry fields, which are null unless the company was `found`."""
    json_keys = {
        field: RESPONSE_FIELD_MAP.get(field, field) for field in REGISTRY_FIELDS
    }
    body = F.when(F.col("http_status") == 200, quote_bare_values(F.col("body")))
    parsed_df = responses_df.withColumn("body", body).withColumn(
        "body", json_members(F.col("body"), json_keys.values())
    )
    is_found = is_json_object(F.col("body"))
    fields = [
        F.when(is_found, F.coalesce(F.col("body")[key], F.lit(""))).alias(field)
        for field, key in json_keys.items()
    ]
    return parsed_df.select(
        "reply_id", "cnpj", "fetched_at", is_found.alias("found"), *fields
    )


def _compared_at() -> Column:
    """Return the fetch time of the last compared response. Imported rows with no `last_reply` count as compared."""
    return F.when(F.col("last_reply").isNull(), F.col("last_checked_at")).otherwise(
        F.col("compared_at")
    )


def find_due_for_comparison(
    df: DataFrame, cache_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Run `find_due_companies` on a stored cache, ignoring responses that were cached but never compared."""
    return find_due_companies(
        df, cache_df.withColumn("last_checked_at", _compared_at()), as_of
    )


def claim_pending_comparisons(cache_df: DataFrame) -> DataFrame:
    """Return cache rows whose latest response is pending comparison, marked as compared and with a `found` flag."""
    updates = {
        "compared_reply": F.col("last_reply"),
        "compared_at": F.col("last_checked_at"),
    }
    pending_df = cache_df.filter(
        ~F.col("last_reply").eqNullSafe(F.col("compared_reply"))
    )
    return pending_df.withColumns(
        updates | {"found": F.col("last_reply").eqNullSafe(F.col("last_found_reply"))}
    )


def refresh_cache(cache_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Upsert parsed responses into the cache in fetch order, regardless of batching or duplicates.

    A successful response replaces all fields. A not-found response only marks the company as not found.
    """
    version = F.struct("fetched_at", "reply_id")
    found_version = F.when(F.col("found"), version)
    incoming_df = parsed_df.groupBy("cnpj").agg(
        F.max(version).alias("new_reply"),
        F.max(found_version).alias("new_found_reply"),
        F.max_by(F.struct(*REGISTRY_FIELDS), found_version).alias("new"),
    )

    last_version = F.greatest("new_reply", "last_reply")
    last_found_version = F.greatest("new_found_reply", "last_found_reply")
    has_newer_record = ~last_found_version.eqNullSafe(F.col("last_found_reply"))
    updates = {
        name: F.when(has_newer_record, F.col("new")[name]).otherwise(F.col(name))
        for name in REGISTRY_FIELDS
    }
    is_not_found = ~last_version.eqNullSafe(last_found_version)
    updates |= {
        "situacao_cadastral": F.when(is_not_found, NOT_FOUND).otherwise(
            updates["situacao_cadastral"]
        ),
        "last_checked_at": F.coalesce(
            last_version["fetched_at"], F.col("last_checked_at")
        ),
        "last_reply": last_version,
        "last_found_reply": last_found_version,
        "compared_at": _compared_at(),
    }
    merged_df = conform_to_schema(cache_df, VERSIONED_CACHE_SCHEMA).join(
        incoming_df, "cnpj", "full"
    )
    return merged_df.withColumns(updates).select(*VERSIONED_CACHE_SCHEMA)


def _drop_not_found(cache_df: DataFrame) -> DataFrame:
    return cache_df.filter(~F.col("situacao_cadastral").eqNullSafe(NOT_FOUND))


def _registry_columns() -> list[Column]:
    return [F.col(field).alias(name) for name, field in REGISTRY_COLUMNS.items()]


def registry_view(companies_df: DataFrame) -> DataFrame:
    """Project cache rows or parsed responses to `cnpj` and the 11 `rf_` columns."""
    return companies_df.select("cnpj", *_registry_columns())


def get_known_companies(cache_df: DataFrame) -> DataFrame:
    """Return the `registry_view` of every cached company that was found at its last check."""
    return registry_view(_drop_not_found(cache_df))


def with_registry_columns(clients_df: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Enrich clients with the 11 `rf_` columns, null without a registry match. Bank fields are unchanged."""
    return clients_df.join(
        get_known_companies(cache_df).withColumnRenamed("cnpj", CLIENT_ID),
        CLIENT_ID,
        "left",
    )


def compare_with_registry(
    clients_df: DataFrame, companies_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per company and mismatched field (`campo`), ignoring case, accents and punctuation.

    `keep` lists pass-through columns: any client column, or `found_at`, the time of the registry lookup.
    """
    record = F.struct(*COMPARED_FIELDS.values())
    registry_df = companies_df.select(
        "cnpj", record.alias("record"), F.col("last_checked_at").alias("found_at")
    )
    value_pairs = [
        F.struct(
            F.lit(bank_col).alias("campo"),
            F.col(bank_col).alias("valor_banco"),
            F.col(f"record.{field}").alias("valor_rf"),
        )
        for bank_col, field in COMPARED_FIELDS.items()
    ]
    matched_df = clients_df.withColumnRenamed(CLIENT_ID, "cnpj").join(
        registry_df, "cnpj"
    )
    normalized_values = F.transform(F.array("valor_banco", "valor_rf"), fold_text)
    are_nonempty_and_distinct = (
        F.size(F.array_except(normalized_values, F.array(F.lit("")))) == 2
    )
    is_divergent = (
        F.col("valor_banco") != F.col("valor_rf")
    ) & are_nonempty_and_distinct
    return matched_df.select(*keep, "cnpj", F.inline(F.array(*value_pairs))).filter(
        is_divergent
    )


def divergences(
    clients_df: DataFrame, cache_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return field mismatches between clients and the cache, excluding companies not found at their last check."""
    return compare_with_registry(clients_df, _drop_not_found(cache_df), keep)


def digest(
    divergences_df: DataFrame, key: str, max_examples: int = DIGEST_EXAMPLES
) -> DataFrame:
    """Return the first `max_examples` divergences per `key`, each with the total count for that key."""
    totals_df = divergences_df.groupBy(key).agg(
        F.count("*").alias("total_divergencias")
    )
    examples_df = top_per_key(
        divergences_df, [key], ["cnpj", "campo"], max_examples
    ).withColumnRenamed("position", "example_no")
    return examples_df.join(totals_df, key).select(
        key,
        "example_no",
        "total_divergencias",
        "cnpj",
        "campo",
        "valor_banco",
        "valor_rf",
    )


def summarize_checks(
    due_df: DataFrame, checked_df: DataFrame, divergences_df: DataFrame
) -> DataFrame:
    """Return each due company's check outcome, divergence count and, if it was found, latest registry fields."""
    counts_df = divergences_df.groupBy("cnpj").agg(F.count("*").alias("divergences"))
    return (
        due_df.select("cnpj")
        .join(checked_df, "cnpj", "left")
        .join(counts_df, "cnpj", "left")
        .select(
            "cnpj",
            F.when(F.col("found"), "FOUND")
            .when(~F.col("found"), NOT_FOUND)
            .otherwise("PENDING")
            .alias("outcome"),
            F.col("last_checked_at").alias("checked_at"),
            F.coalesce("divergences", F.lit(0)).alias("divergences"),
            *(
                F.when(F.col("found"), F.col(field)).alias(name)
                for name, field in REGISTRY_COLUMNS.items()
            ),
        )
    )


def paginate_divergences(
    divergences_df: DataFrame, page_size: int = DIVERGENCES_PER_PAGE
) -> DataFrame:
    """Number all divergences newest first, both globally (with a `page_no`) and within each field."""
    order_by = [F.desc("found_at"), "cnpj", "campo", "job_id"]
    column_renames = {"position": "field_position", "total": "field_total"}
    by_field_df = number_rows(divergences_df, ["campo"], order_by).withColumnsRenamed(
        column_renames
    )
    return number_rows(by_field_df, [], order_by).selectExpr(
        "cnpj",
        "campo",
        "valor_banco",
        "valor_rf",
        "found_at",
        "position",
        f"(position - 1) div {page_size} + 1 AS page_no",
        "total",
        "field_position",
        "field_total",
    )


def closed_company_accounts(clients_df: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Return clients with an open account whose company the registry lists as closed or suspended."""
    normalized_df = _drop_not_found(cache_df).withColumn(
        "situacao", optimizer_barrier(fold_text(F.col("descricao_situacao")))
    )
    closed_df = normalized_df.filter(
        F.col("situacao").isin(*CLOSED_OR_SUSPENDED)
    ).withColumnRenamed("cnpj", CLIENT_ID)
    matched_df = clients_df.join(
        closed_df.select(CLIENT_ID, "razao_social", "situacao", "last_checked_at"),
        CLIENT_ID,
    )
    return filter_without_pushdown(
        matched_df, fold_text(F.col("status_cc")) == OPEN_ACCOUNT
    ).select(
        CLIENT_ID,
        "nome_cliente",
        CONSULTANT_ID,
        REPORT_DATE,
        "razao_social",
        "situacao",
        "last_checked_at",
    )
