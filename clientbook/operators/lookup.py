"""Batch client lookups. Requests are a DataFrame, so the same query plan serves one request or millions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import digits_only
from clientbook.layout import CLIENT_ID, EVENT_SCHEMA, ID_DIGITS, REPORT_DATE
from clientbook.operators.columns import quoted
from clientbook.operators.history import oldest_first
from clientbook.operators.paging import (
    join_page_rows,
    get_requested_ids,
    filter_requested_clients,
    parse_page_requests,
    filter_by_ids,
)
from clientbook.operators.registry import (
    REGISTRY_COLUMNS,
    is_company_id,
    is_due,
    get_known_companies,
    with_registry_columns,
)
from clientbook.operators.skew import lookup_join, number_rows, salted_join
from clientbook.sources.folders import materialize

CLIENT_PAGE_SIZE = 1
CHANGE_PAGE_SIZE = 100

ANSWER_COLUMNS = ("request_id", "position", "documento_consultado", "outcome", "total")


def find_exact_matches(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the state rows whose id exactly matches a requested id (`documento`)."""
    return filter_by_ids(state.withColumn("documento", F.col(CLIENT_ID)), ids)


def find_digit_matches(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the state rows whose id, stripped of non-digits, matches a requested id (`documento`).

    Uses the precomputed digits column if the state has one, so that Parquet can skip row groups.
    """
    digits = (
        F.col(ID_DIGITS)
        if ID_DIGITS in state.columns
        else digits_only(F.col(CLIENT_ID))
    )
    return filter_by_ids(state.withColumn("documento", digits), ids)


def find_clients(state: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each requested id's `exact` match, falling back to digits-only matches ranked newest first.

    The state is scanned once for exact matches, and a second time only for the unmatched ids.
    """
    client = F.expr(
        f"struct({', '.join(quoted(name) for name in state.columns if name != ID_DIGITS)}) AS client"
    )
    exact = materialize(find_exact_matches(state, ids).select("documento", client))
    by_digits = materialize(
        find_digit_matches(state, ids.join(exact, "documento", "left_anti")).select(
            "documento", client
        )
    )
    fallbacks = number_rows(
        by_digits,
        ["documento"],
        [F.desc(f"client.{REPORT_DATE}"), F.asc(f"client.{CLIENT_ID}")],
    )
    exact_columns = {"position": F.lit(1), "total": F.lit(1), "exact": F.lit(True)}
    return fallbacks.withColumn("exact", F.lit(False)).unionByName(
        exact.withColumns(exact_columns)
    )


def lookup_clients(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a page of state rows for each request, or a single row at position 0 if the page is empty.

    An id stored as plain digits takes precedence (EXACT). If there is none, ids stored with
    punctuation are returned newest first (FALLBACK). The other outcomes are NOT_FOUND and INVALID.
    """
    pages = parse_page_requests(requests, CLIENT_PAGE_SIZE)
    matches = find_clients(state, get_requested_ids(pages))

    # An id's first match determines the outcome and the total, and for nearly every request it is the whole page.
    is_valid = F.col("valid")
    is_first = F.col("position") == 1
    is_empty = ~is_valid | (F.col("first") > F.col("total"))
    first_rows = (
        salted_join(
            pages,
            matches.filter(is_first),
            ["documento"],
            spread_by="request_id",
            how="left",
        )
        .fillna({"total": 0})
        .filter(is_empty | (F.col("first") == 1))
        .withColumns(
            {
                "position": F.when(is_empty, 0).otherwise(1),
                "client": F.when(~is_empty, F.col("client")),
            }
        )
    )
    remaining = join_page_rows(
        pages.filter(F.col("last") > 1), matches.filter(~is_first)
    ).withColumn("valid", F.lit(True))
    match_type = (
        F.when(F.col("exact"), "EXACT")
        .when(~F.col("exact"), "FALLBACK")
        .otherwise("NOT_FOUND")
    )
    return first_rows.unionByName(remaining, allowMissingColumns=True).select(
        "request_id",
        "position",
        F.col("documento").alias("documento_consultado"),
        F.when(is_valid, match_type).otherwise("INVALID").alias("outcome"),
        F.when(is_valid, F.col("total")).alias("total"),
        "client.*",
    )


def lookup_with_registry(
    state: DataFrame, cache: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per request: the stored client, falling back to the company's registry record.

    Requests to the `registry` endpoint skip the client state.
    """
    normalized = requests.select(
        "request_id", "endpoint", digits_only(F.col("documento")).alias("documento")
    )
    ids = (
        normalized.filter("endpoint != 'registry' AND documento IS NOT NULL")
        .select("documento")
        .distinct()
    )
    matches = find_clients(state.select(CLIENT_ID, "nome_cliente", REPORT_DATE), ids)
    clients = matches.filter(F.col("position") == 1).select("documento", "client.*")
    companies = (
        get_known_companies(cache)
        .filter(is_company_id(F.col("cnpj")))
        .withColumn("documento", F.col("cnpj"))
    )
    results = salted_join(
        normalized,
        clients.join(companies, "documento", "full"),
        ["documento"],
        "request_id",
        "left",
    )

    from_state = (F.col("endpoint") != "registry") & F.col(CLIENT_ID).isNotNull()
    source = F.when(from_state, "client_state").when(
        F.col("cnpj").isNotNull(), "receita_federal_cache"
    )
    return results.select(
        "request_id",
        F.col("documento").alias("documento_consultado"),
        source.alias("data_source"),
        F.when(from_state, F.col(CLIENT_ID)).otherwise(F.col("cnpj")).alias(CLIENT_ID),
        F.when(from_state, F.col("nome_cliente"))
        .otherwise(F.col("rf_razao_social"))
        .alias("nome_cliente"),
        F.when(from_state, F.col(REPORT_DATE)).alias(REPORT_DATE),
        *(F.when(~from_state, F.col(name)).alias(name) for name in REGISTRY_COLUMNS),
    )


def build_client_view(
    state: DataFrame,
    cache: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    registry_fallback: bool = True,
) -> DataFrame:
    """Return one row per request with all state columns and the 11 registry columns. Pagination is ignored.

    The `outcome` is INVALID if the id has no digits, or CLIENT for the first match of `lookup_clients`. For other
    companies it is REGISTRY if a registry check in the last 30 days found them, and CHECK_DUE if no check ran in that
    period; both require `registry_fallback`. Everything else is NOT_FOUND.
    """
    documento = F.col("documento")
    normalized = requests.select(
        "request_id", digits_only(documento).alias("documento")
    )
    ids = normalized.filter(documento.isNotNull()).select("documento").distinct()
    clients = (
        find_clients(state, ids)
        .filter(F.col("position") == 1)
        .select("documento", "client.*")
    )
    cache_keys = ids.union(clients.select(CLIENT_ID)).distinct()
    cached = materialize(
        filter_by_ids(cache.withColumn("documento", F.col("cnpj")), cache_keys)
    )

    results = with_registry_columns(clients, cached).withColumn(
        "outcome", F.lit("CLIENT")
    )
    fresh = cached.filter(
        F.lit(registry_fallback) & is_company_id(documento) & ~is_due(as_of)
    )
    fresh = fresh.join(clients.select("documento"), "documento", "left_anti")
    companies = fresh.select("documento").join(
        get_known_companies(fresh), documento == F.col("cnpj"), "left"
    )
    fallback_columns = {
        "outcome": F.when(F.col("cnpj").isNull(), "NOT_FOUND").otherwise("REGISTRY"),
        CLIENT_ID: F.col("cnpj"),
        "nome_cliente": F.col("rf_razao_social"),
    }
    results = results.unionByName(
        companies.withColumns(fallback_columns), allowMissingColumns=True
    )

    check_due = F.lit(registry_fallback) & is_company_id(documento)
    unmatched_outcome = (
        F.when(documento.isNull(), "INVALID")
        .when(check_due, "CHECK_DUE")
        .otherwise("NOT_FOUND")
    )
    return salted_join(normalized, results, ["documento"], "request_id", "left").select(
        "request_id",
        documento.alias("documento_consultado"),
        F.coalesce("outcome", unmatched_outcome).alias("outcome"),
        *clients.drop("documento").columns,
        *REGISTRY_COLUMNS,
    )


def lookup_change_log(
    history: DataFrame, catalog: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return a page of the client's events for each request, oldest first, with each event's source file."""
    pages = parse_page_requests(requests, CHANGE_PAGE_SIZE)
    events = number_rows(
        filter_requested_clients(history, pages), ["documento"], oldest_first()
    )
    files = catalog.select(F.col("id").alias("file_id"), "file_date", "filename")
    results = lookup_join(
        join_page_rows(pages, events),
        files,
        ["file_id"],
        spread_by="request_id",
        how="left",
    )
    total = F.col("total").alias("total_eventos")
    return results.select(
        "request_id", "position", total, "id", *EVENT_SCHEMA, "file_date", "filename"
    )
