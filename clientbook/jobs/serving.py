"""Read-only queries that serve client data from a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from clientbook.jobs.history import get_merged_jobs
from clientbook.jobs.merge import read_current_rows, read_with_search_keys
from clientbook.jobs.snapshots import read_snapshots
from clientbook.jobs.tables import CATALOG, HISTORY, REGISTRY_CACHE, STATE
from clientbook.operators import lookup, timeline
from clientbook.operators.audit import audit_freshness
from clientbook.operators.history import with_replay_order
from clientbook.sources.store import Store


def serve_clients(
    store: Store, requests: DataFrame, as_of: datetime, registry_fallback: bool = True
) -> DataFrame:
    """Return one result per request: the enriched client row or, with `registry_fallback`, a fresh registry record."""
    tables = store.frozen()
    state = read_with_search_keys(tables, STATE)
    cache = read_current_rows(tables, REGISTRY_CACHE)
    return lookup.build_client_view(state, cache, requests, as_of, registry_fallback)


def serve_matches(store: Store, requests: DataFrame) -> DataFrame:
    """Return a page of matching state rows for each request."""
    return lookup.lookup_clients(read_with_search_keys(store, STATE), requests)


def serve_timelines(store: Store, requests: DataFrame) -> DataFrame:
    """Return a page of the client's snapshots for each request, with the changes in each snapshot."""
    return timeline.list_changes(
        timeline.ordered_snapshots(read_snapshots(store), requests)
    )


def serve_change_logs(store: Store, requests: DataFrame) -> DataFrame:
    """Return a page of the client's change log for each request."""
    tables = store.frozen()
    return lookup.lookup_change_log(
        tables.read(HISTORY), read_current_rows(tables, CATALOG), requests
    )


def state_freshness(store: Store, as_of: datetime) -> DataFrame:
    """Report the data freshness of each stored client, based on the loads whose snapshots are still retained."""
    jobs = get_merged_jobs(store)
    snapshots = with_replay_order(read_snapshots(store), jobs)
    return audit_freshness(
        read_current_rows(store, STATE), snapshots, jobs.count(), as_of
    )
