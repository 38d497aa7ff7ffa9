"""Maintain one current row per client, so that older data never overwrites newer data.

Report dates are compared as strings, with null treated as empty. Cleaned dates sort chronologically
that way, and unparseable text such as `sem data` compares greater than any date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.functions.display import format_fields
from clientbook.functions.text import digits_only, serialize_cells, deserialize_cells
from clientbook.layout import CLIENT_ID, JOB_ID, REPORT_DATE, SOURCE_FIELDS
from clientbook.operators.bloom import apply_bloom_filter
from clientbook.operators.cleansing import clean_report, filter_client_rows
from clientbook.operators.skew import (
    Order,
    first_per_key,
    fits_one_task,
    detect_skewed_keys,
    salted_join,
)
from clientbook.sources.buckets import bucket_count
from clientbook.sources.folders import materialize_with_metrics

OUTCOMES = INSERTED, REPLACED, LATE = "inserted", "replaced", "late"

# Size of an era: the maximum range of loads that one task processes for a client.
LOADS_PER_ERA = 20_000

# Maximum number of report rows to sort with all their columns when selecting the latest.
MAX_RANKED_WHOLE = 250_000


def version_of(column: str = REPORT_DATE) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def newest_first() -> list[Column]:
    """Return the descending sort order for a client's report rows: by report date, then by arrival."""
    return [F.desc(name) for name in (REPORT_DATE, "loaded_at", JOB_ID, "row_no")]


def latest_per_client(rows: DataFrame) -> DataFrame:
    """Select and clean the latest raw report row for each client.

    Full-width input is counted first, which triggers a Spark job. If large, it is ranked on its key columns first.
    """
    candidates = filter_client_rows(rows)
    if set(SOURCE_FIELDS) <= set(rows.columns) and rows.count() > MAX_RANKED_WHOLE:
        candidates = _prefilter_latest_rows(candidates)
    return clean_report(
        first_per_key(candidates, [CLIENT_ID], newest_first()), SOURCE_FIELDS
    )


def _prefilter_latest_rows(rows: DataFrame) -> DataFrame:
    """Keep each client's latest row, plus rare Bloom filter false positives, in bounded-size partitions by client."""
    key_columns = (CLIENT_ID, REPORT_DATE, "loaded_at", JOB_ID, "row_no")
    row_hash = F.xxhash64(*key_columns).alias("_mark")
    latest = first_per_key(rows.select(*key_columns), [CLIENT_ID], newest_first())
    hashes, metrics = materialize_with_metrics(
        latest.select(row_hash), rows=F.count("*")
    )
    candidates = apply_bloom_filter(
        rows.select("*", row_hash), hashes, "_mark", metrics.rows
    ).drop("_mark")
    return candidates.repartition(
        bucket_count(rows.sparkSession, metrics.rows), CLIENT_ID
    )


def latest_per_load(rows: DataFrame, ties: Sequence[str] = ("row_no",)) -> DataFrame:
    """Deduplicate by client and load, keeping the row with the greatest report date, then the greatest `ties`."""
    order = [F.desc(name) for name in (REPORT_DATE, *ties)]
    return first_per_key(
        rows.filter(F.col(CLIENT_ID).isNotNull()), [CLIENT_ID, JOB_ID], order
    )


def merge_latest(
    batch: DataFrame,
    state: DataFrame,
    key: str = CLIENT_ID,
    version_col: str | None = REPORT_DATE,
    ties: Order = (),
    of_key: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch into a state with unique keys, and return the new state.

    A batch row replaces the whole stored row, nulls included, unless its version is older. Without
    a version column it always does. `ties` orders batch rows of equal key and version; the first is kept.
    Rows with a null key are dropped, and keys absent from the batch are left unchanged.

    The state is only used in sort-merge joins on the key. If it is bucketed and the batch is
    co-partitioned, it is not shuffled, and the result keeps that partitioning. List columns that are
    functionally dependent on the key in `of_key` to let filters on them push down to the batch's files.
    """
    order = [*([version_of(version_col).desc()] if version_col else []), *ties, key]
    latest = first_per_key(batch.filter(F.col(key).isNotNull()), [key, *of_key], order)
    accepted = (
        filter_accepted_rows(latest, state, key, version_col) if version_col else latest
    )
    unchanged = state.filter(F.col(key).isNotNull()).join(
        accepted.select(key).hint("merge"), key, "left_anti"
    )
    merged = unchanged.unionByName(accepted, allowMissingColumns=True)
    return merged.selectExpr(*(f"`{name}`" for name in state.columns))


def filter_accepted_rows(
    batch: DataFrame,
    state: DataFrame,
    key: str = CLIENT_ID,
    version_col: str = REPORT_DATE,
) -> DataFrame:
    """Return the rows of a deduplicated batch that `merge_latest` would store. Reads only stored keys and versions."""
    stored = state.select(key, version_of(version_col).alias("_stored_version"))
    joined = batch.filter(F.col(key).isNotNull()).join(
        stored.hint("merge"), key, "left"
    )
    return joined.filter(version_of(version_col) >= version_of("_stored_version")).drop(
        "_stored_version"
    )


def replay_loads(
    rows: DataFrame,
    load_count: int,
    state: DataFrame | None = None,
    fields: Sequence[str] = SOURCE_FIELDS,
    ties: Sequence[str] = ("row_no",),
    carry: Sequence[Column] = (),
    buckets: int = 0,
    row_count: int | None = None,
    mostly_late: bool = False,
) -> DataFrame:
    """Compute the effect of merging the loads sequentially, for all loads at once.

    `rows` must be cleaned and include `file_id` and the load sequence number `load_no`, from 1 to
    `load_count`. The result has one row (step) per client and load with its `outcome`, the string
    values of `fields` as `cells`, the values stored before that load as `previous`, and the `carry`
    columns. `stands` flags an accepted row that no later load in its era replaces.

    The stored version is always the greatest seen so far, so a running maximum identifies late rows.
    Rows are first deduplicated to one per client and load. If a client still has too many, the loads
    are split into ranges (eras) that are replayed in parallel. The state is joined last, so a state
    with `buckets` by client is not shuffled unless the input is much larger. The input is counted
    unless `row_count` is given. With `mostly_late`, as suits previously merged loads, rows older than
    the state are identified up front. Those steps may then lack `cells`, `previous` and the `carry`
    columns.
    """
    row_count = rows.count() if row_count is None else row_count
    num_partitions = max(buckets, bucket_count(rows.sparkSession, row_count))
    key_columns = (
        CLIENT_ID,
        REPORT_DATE,
        JOB_ID,
        "row_no",
        "loaded_at",
        "file_id",
        "load_no",
    )
    rows = rows.filter(F.col(CLIENT_ID).isNotNull())
    if mostly_late and state is not None and not fits_one_task(row_count):
        # Include every row without its payload. Potentially accepted rows also get a full copy, which takes precedence.
        full_rows = _pack_fields(
            _prefilter_accepted_rows(rows, state), fields, *key_columns, *carry
        )
        packed = full_rows.unionByName(
            rows.select(*key_columns), allowMissingColumns=True
        )
        ties = (*ties, "cells")
    else:
        packed = _pack_fields(rows, fields, *key_columns, *carry)
    has_eras = load_count >= LOADS_PER_ERA and _has_skewed_client(rows)
    era = F.expr(
        f"load_no div {LOADS_PER_ERA if has_eras else max(LOADS_PER_ERA, load_count + 1)}"
    )
    if has_eras:
        steps = latest_per_load(packed, ties).withColumn("_era", era)
        steps = steps.unionByName(_state_at_era_start(steps), allowMissingColumns=True)
        steps = steps.repartition(num_partitions, CLIENT_ID, "_era")
    elif fits_one_task(row_count):
        steps = (
            latest_per_load(packed, ties)
            .repartition(num_partitions, CLIENT_ID)
            .withColumn("_era", era)
        )
    else:
        steps = _dedupe_and_partition_by_client(
            packed, detect_skewed_keys(rows, [CLIENT_ID]), ties, num_partitions
        ).withColumn("_era", era)

    # Rows carried over from earlier eras have no load number and sort first.
    load_window = Window.partitionBy(CLIENT_ID, "_era").orderBy(
        F.asc_nulls_first("load_no")
    )
    preceding = load_window.rowsBetween(Window.unboundedPreceding, -1)
    era_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_key = F.struct(version_of(), "load_no")
    # These expressions are independent, so one pass over a client's rows computes all three.
    window_columns = {
        "_stored_version": F.max(version_of()).over(preceding),
        "previous": F.max_by("cells", sort_key).over(preceding),
        "_winner": F.max(sort_key).over(era_window),
    }
    steps = steps.withColumns(window_columns).filter(F.col("load_no").isNotNull())
    if state is not None:
        steps = _seed_from_state(state, steps, fields, has_eras)

    stored_version = F.col("_stored_version")
    outcome = (
        F.when(stored_version.isNull(), INSERTED)
        .when(version_of() >= stored_version, REPLACED)
        .otherwise(LATE)
    )
    is_final_in_era = (F.col("load_no") == F.col("_winner.load_no")) & (outcome != LATE)
    steps = steps.withColumns(
        {name: deserialize_cells(F.col(name)) for name in ("cells", "previous")}
    )
    return steps.withColumns({"outcome": outcome, "stands": is_final_in_era}).drop(
        "_stored_version", "_winner", "_era"
    )


def _has_skewed_client(rows: DataFrame) -> bool:
    """Return whether any client appears in too many loads for one task. Triggers a Spark job over the keys."""
    load_counts = (
        rows.select(CLIENT_ID, "load_no").distinct().groupBy(CLIENT_ID).count()
    )
    return not load_counts.filter(F.col("count") >= LOADS_PER_ERA).isEmpty()


def _pack_fields(
    rows: DataFrame, fields: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select `columns` and serialize `fields` into a single `cells` column for shuffling and sorting."""
    return rows.select(*columns, format_fields(fields).alias("cells")).withColumn(
        "cells", serialize_cells(F.col("cells"))
    )


def _prefilter_accepted_rows(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Keep rows no older than their client's stored row, plus rare Bloom filter false positives. Shuffles only keys."""
    version_key = F.concat_ws(" ", CLIENT_ID, REPORT_DATE).alias("_offer")
    accepted = filter_accepted_rows(
        rows.select(CLIENT_ID, REPORT_DATE).distinct(), state
    )
    accepted_keys, metrics = materialize_with_metrics(
        accepted.select(version_key), rows=F.count("*")
    )
    return apply_bloom_filter(
        rows.select("*", version_key), accepted_keys, "_offer", metrics.rows
    )


def _dedupe_and_partition_by_client(
    rows: DataFrame, is_skewed: Column | None, ties: Sequence[str], num_partitions: int
) -> DataFrame:
    """Apply `latest_per_load` and partition by client in one shuffle. Only skewed clients are deduplicated first."""
    if is_skewed is not None:
        rows = rows.filter(~is_skewed).unionByName(
            latest_per_load(rows.filter(is_skewed), ties)
        )
    return latest_per_load(rows.repartition(num_partitions, CLIENT_ID), ties)


def _seed_from_state(
    state: DataFrame, steps: DataFrame, fields: Sequence[str], has_eras: bool
) -> DataFrame:
    """Use the client's state row as each step's previous version, unless an earlier load has replaced it."""
    stored = _pack_fields(state, fields, CLIENT_ID, version_of().alias("_version"))
    stored = stored.select(
        CLIENT_ID, F.struct("_version", "cells").alias("_first")
    ).hint("merge")
    keys = [CLIENT_ID]
    joined = (
        salted_join(steps, stored, keys, "_era", "left")
        if has_eras
        else steps.join(stored, keys, "left")
    )
    state_version = F.col("_first._version")
    replay_version = F.col("_stored_version")
    state_is_newer = state_version.isNotNull() & (
        replay_version.isNull() | (state_version > replay_version)
    )
    previous = F.when(state_is_newer, F.col("_first.cells")).otherwise(
        F.col("previous")
    )
    return joined.withColumns(
        {
            "previous": previous,
            "_stored_version": F.greatest(state_version, replay_version),
        }
    ).drop("_first")


def _state_at_era_start(steps: DataFrame) -> DataFrame:
    """For each client and era, return the latest row across all earlier eras."""
    latest_per_era = first_per_key(
        steps, [CLIENT_ID, "_era"], [version_of().desc(), F.desc("load_no")]
    )
    preceding = (
        Window.partitionBy(CLIENT_ID)
        .orderBy("_era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sort_key = F.struct(version_of(), "_era")
    prior_values = [
        F.max_by(name, sort_key).over(preceding).alias(name)
        for name in (REPORT_DATE, "cells")
    ]
    seeds = latest_per_era.select(
        CLIENT_ID,
        "_era",
        *prior_values,
        F.count("*").over(preceding).alias("eras_before"),
    )
    return seeds.filter(F.col("eras_before") > 0).drop("eras_before")


def final_steps(replayed: DataFrame, load_count: int) -> DataFrame:
    """Return each client's last accepted replay step, omitting clients whose stored row was never replaced."""
    candidates = replayed.filter("stands")
    return (
        first_per_key(candidates, [CLIENT_ID], [F.desc("load_no")])
        if load_count >= LOADS_PER_ERA
        else candidates
    )


def count_outcomes(replayed: DataFrame) -> DataFrame:
    """Count each load's `clients`, and how many of them were `inserted`, `replaced` or `late`."""
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return replayed.groupBy(JOB_ID).agg(F.count("*").alias("clients"), *outcome_counts)


def dedupe_by_tax_id(state: DataFrame) -> DataFrame:
    """Normalize tax ids to digits only and keep the latest row for each.

    `stored_id` is the retained row's original id, and `merged_rows` counts the rows that shared the tax id.
    """
    rows = state.withColumns(
        {"stored_id": F.col(CLIENT_ID), CLIENT_ID: digits_only(F.col(CLIENT_ID))}
    )
    rows = rows.filter(F.col(CLIENT_ID).isNotNull())
    latest = first_per_key(
        rows, [CLIENT_ID], [F.desc(REPORT_DATE), F.desc("stored_id")]
    )
    return latest.join(
        rows.groupBy(CLIENT_ID).agg(F.count("*").alias("merged_rows")), CLIENT_ID
    )
