"""Client timelines: changes between consecutive snapshots and the validity periods of field values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import clean_cell
from clientbook.layout import (
    CLIENT_ID,
    CONSULTANT_ID,
    JOB_ID,
    PARTNER_ID,
    REPORT_DATE,
    SOURCE_COLUMNS,
)
from clientbook.operators.cleansing import (
    clean_report,
    filter_client_rows,
    filter_dated_client_rows,
)
from clientbook.operators.columns import columns_to_array, column_names_array
from clientbook.operators.history import changed_fields
from clientbook.operators.merge import newest_first
from clientbook.operators.paging import (
    join_page_rows,
    filter_requested_clients,
    parse_page_requests,
)
from clientbook.operators.skew import first_per_key, number_rows
from clientbook.sources.folders import materialize

TIMELINE_PAGE_SIZE = 50
VERSIONED_FIELDS = (PARTNER_ID, CONSULTANT_ID, "status_cc")

_SNAPSHOT_COLUMNS = (
    "documento",
    "position",
    "total_snapshots",
    REPORT_DATE,
    "carregado_em",
    JOB_ID,
    "row_no",
    "previous",
    "cells",
)


def ordered_snapshots(rows: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Number each client's raw rows by report date, adding the cleaned `cells` and their `previous` values.

    Late-arriving and duplicate rows are included. If `requests` is given, return one page per request.
    The lag is computed before pagination, so the first snapshot of a later page keeps its `previous` values.
    """
    snapshots = clean_report(
        filter_client_rows(rows), (PARTNER_ID, CONSULTANT_ID)
    ).select(
        F.col(CLIENT_ID).alias("documento"),
        REPORT_DATE,
        F.col("loaded_at").alias("carregado_em"),
        JOB_ID,
        "row_no",
        columns_to_array(SOURCE_COLUMNS).alias("cells"),
    )

    def number_snapshots(df: DataFrame) -> DataFrame:
        order_by = [F.asc_nulls_last(REPORT_DATE), "carregado_em", JOB_ID, "row_no"]
        return number_rows(
            df, ["documento"], order_by, carry="cells"
        ).withColumnRenamed("total", "total_snapshots")

    def clean_arrays(df: DataFrame, *array_cols: str) -> DataFrame:
        return df.withColumns(
            {name: F.transform(name, clean_cell) for name in array_cols}
        )

    if requests is None:
        return number_snapshots(clean_arrays(snapshots, "cells")).select(
            *_SNAPSHOT_COLUMNS
        )
    # Defer cleaning until after pagination, since pages cover only a small part of a large client's rows.
    pages = parse_page_requests(requests, TIMELINE_PAGE_SIZE)
    page_rows = join_page_rows(
        pages, number_snapshots(filter_requested_clients(snapshots, pages))
    )
    return clean_arrays(page_rows, "previous", "cells").select(
        "request_id", *_SNAPSHOT_COLUMNS
    )


def list_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per ordered snapshot and changed column (`campo`), with its old (`de`) and new (`para`) values.

    A first or unchanged snapshot produces one row with these three columns set to null.
    """
    metadata_cols = snapshots.drop("previous", "cells").columns
    changes = changed_fields(snapshots, SOURCE_COLUMNS)
    return changes.selectExpr(
        *metadata_cols, "field_name AS campo", "old_value AS de", "new_value AS para"
    )


def nest_changes(snapshots: DataFrame) -> DataFrame:
    """Return each ordered snapshot with maps of its changes (`campos_alterados`, null if none) and cells (`dados`)."""
    names = column_names_array(SOURCE_COLUMNS)
    previous = F.col("previous")
    cells = F.col("cells")
    pairs = F.zip_with(
        previous, cells, lambda old, new: F.struct(old.alias("de"), new.alias("para"))
    )
    changes = F.map_filter(
        F.map_from_arrays(names, pairs),
        lambda _, pair: ~pair["de"].eqNullSafe(pair["para"]),
    )
    nested_cols = {
        "campos_alterados": F.when(previous != cells, changes),
        "dados": F.map_from_arrays(names, cells),
    }
    return snapshots.withColumns(nested_cols).drop("previous", "cells")


def client_versions(
    rows: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of each client's `fields` from raw rows. The latest version has a null `valid_to`."""
    daily_df = first_per_key(
        filter_dated_client_rows(rows), [CLIENT_ID, "reported_at"], newest_first()
    )
    daily_df = materialize(
        clean_report(daily_df, fields).select(
            CLIENT_ID, "reported_at", F.struct(*fields).alias("values")
        )
    )
    numbered_df = number_rows(daily_df, [CLIENT_ID], ["reported_at"], carry="values")
    version_starts = numbered_df.filter(
        ~F.col("values").eqNullSafe(F.col("previous"))
    ).select(
        CLIENT_ID,
        "values",
        F.struct("reported_at", "position").alias("start"),
        (F.col("total") + 1).alias("end_position"),
    )
    # Sort descending so that `previous` holds the start of the next version.
    versions = number_rows(
        version_starts, [CLIENT_ID], [F.desc("start")], carry="start"
    )
    return versions.select(
        CLIENT_ID,
        (F.col("total") - F.col("position") + 1).cast("int").alias("version_no"),
        "values.*",
        F.col("start.reported_at").alias("valid_from"),
        F.col("previous.reported_at").alias("valid_to"),
        (
            F.coalesce("previous.position", "end_position") - F.col("start.position")
        ).alias("snapshots"),
    )
