"""Identify uploaded files and deduplicate them against the file catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import date_in_filename
from clientbook.operators.skew import salted_join
from clientbook.sources.folders import materialize

# Deduplication key for files. Identical content with a different report date counts as a different file.
FILE_KEY = ("file_date", "hash_sha256")

NEW, REPEAT, KNOWN = "NEW", "REPEAT", "KNOWN"


def stable_id(*parts: Column | str) -> Column:
    """Build a deterministic, UUID-formatted id from `parts`, so that retries assign the same id."""
    return F.regexp_replace(
        F.sha2(F.concat_ws("|", *parts), 256),
        "(.{8})(.{4})(.{4})(.{4})(.{12}).*",
        "$1-$2-$3-$4-$5",
    )


def add_upload_metadata(uploads: DataFrame) -> DataFrame:
    """Derive each upload's hash, report date (from the filename, else the upload date) and dated storage path."""
    upload_date = F.col("uploaded_at").cast("date")
    return uploads.select(
        "upload_id",
        "filename",
        "uploaded_at",
        F.sha2("content", 256).alias("hash_sha256"),
        F.coalesce(date_in_filename(F.col("filename")), upload_date).alias("file_date"),
        F.concat(F.date_format(upload_date, "yyyy/MM/dd/"), "filename").alias(
            "minio_path"
        ),
    )


def classify_uploads(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return upload metadata with an `outcome`: KNOWN if in the catalog, NEW for a first upload, else REPEAT."""
    metadata = materialize(add_upload_metadata(uploads))
    first_uploads = metadata.groupBy(*FILE_KEY).agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("first")
    )
    files = first_uploads.join(
        catalog.select(*FILE_KEY, F.lit(True).alias("known")), list(FILE_KEY), "left"
    )
    outcome = (
        F.when(F.col("known"), KNOWN)
        .when(F.col("upload_id") == F.col("first.upload_id"), NEW)
        .otherwise(REPEAT)
    )
    joined = salted_join(metadata, files, FILE_KEY, spread_by="upload_id")
    return joined.select(*metadata.columns, outcome.alias("outcome"))


def build_catalog_entries(classified: DataFrame) -> DataFrame:
    """Build catalog rows for NEW uploads, marked as unprocessed and as valid until a load finds otherwise."""
    return classified.filter(F.col("outcome") == NEW).withColumns(
        {
            "id": stable_id(*FILE_KEY),
            "downloaded_at": F.col("uploaded_at"),
            "is_valid": F.lit(True),
            "is_processed": F.lit(False),
        }
    )
