"""Maintain the registry cache and verify reported companies against it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.merge import read_current_rows, upsert_rows, lookup_rows_by_key
from clientbook.jobs.tables import ALERTS, DIVERGENCES, REGISTRY_CACHE, VERIFIED_CLIENTS
from clientbook.layout import CLIENT_ID
from clientbook.operators import registry
from clientbook.operators.alerts import divergence_warnings
from clientbook.operators.merge import latest_per_client
from clientbook.operators.skew import salted_join
from clientbook.session import run_concurrently
from clientbook.sources.folders import materialize
from clientbook.sources.store import Store


def refresh_registry(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert landed registry responses into the cache, writing only the affected companies, and return the cache."""
    with store.batch() as batch:
        affected_entries = lookup_rows_by_key(batch, REGISTRY_CACHE, responses)
        upsert_rows(
            batch,
            REGISTRY_CACHE,
            registry.refresh_cache(
                affected_entries, registry.parse_responses(responses)
            ),
        )
        return read_current_rows(batch, REGISTRY_CACHE).select(*registry.CACHE_SCHEMA)


def verify_companies(
    store: Store, reports: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Verify the companies in raw reports that are due for a check against landed responses, and return the outcomes.

    The cache, verified clients, divergences and a single divergence warning are committed atomically. Each
    response is compared only once, whether it is new or already cached: a company stays PENDING
    until it has a response newer than the last one compared.
    """
    with store.batch() as batch:
        cache = read_current_rows(batch, REGISTRY_CACHE)
        clients = materialize(latest_per_client(reports))
        due_cnpjs = registry.find_due_for_comparison(clients, cache, as_of).select(
            "cnpj"
        )
        parsed = registry.parse_responses(
            salted_join(responses, due_cnpjs, ["cnpj"], "reply_id", "left_semi")
        )
        checked = materialize(
            registry.claim_pending_comparisons(
                registry.refresh_cache(cache.join(due_cnpjs, "cnpj"), parsed)
            )
        )
        registered = checked.filter("found")

        def update_cache() -> None:
            upsert_rows(batch, REGISTRY_CACHE, checked)

        def upsert_verified_clients() -> None:
            verified = clients.join(
                registry.registry_view(registered).withColumnRenamed("cnpj", CLIENT_ID),
                CLIENT_ID,
            )
            upsert_rows(batch, VERIFIED_CLIENTS, verified)

        def record_divergences() -> DataFrame:
            mismatches = registry.compare_with_registry(
                clients, registered, keep=["found_at"]
            )
            new_divergences = batch.append(
                DIVERGENCES, mismatches.withColumn("job_id", F.lit(batch.id))
            )
            upsert_rows(
                batch,
                ALERTS,
                divergence_warnings(registry.digest(new_divergences, "job_id")),
            )
            return new_divergences

        *_, divergences = run_concurrently(
            store.spark, update_cache, upsert_verified_clients, record_divergences
        )
    return registry.summarize_checks(due_cnpjs, checked, divergences)
