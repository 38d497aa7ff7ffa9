"""Feed and load alerts. Each alert has a deduplication key so that it is raised only once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.functions.json_text import is_json_object, json_members
from clientbook.layout import texts
from clientbook.operators.catalog import NEW, add_upload_metadata, classify_uploads
from clientbook.operators.columns import conform_to_schema
from clientbook.operators.runs import DEAD
from clientbook.operators.skew import first_per_key, salted_join

WARNING, CRITICAL = "WARNING", "CRITICAL"
HASH_REPEAT = "HASH_REPEAT"

# A report normally arrives on its report date or the day after.
MAX_REPORT_AGE_DAYS = 1
MIN_STALE_DELIVERIES = 2

FEED_ALERT_SCHEMA = {
    **texts("dedup_key", "event_type", "severity"),
    "file_date": "date",
    "job_id": "string",
    "occurrences": "bigint",
    "message": "string",
}
SIGNAL_COLUMNS = (
    "dedup_key",
    "signal_id",
    "event_type",
    "severity",
    "message",
    "created_at",
)


def dedup_key(
    event_type: Column, job_id: Column, file_date: Column, schema_version: Column
) -> Column:
    """Build the key: `job:{job}:{type}` if there is a job, else `file_date:{date}:{type}[:{schema_version}]`."""
    date_str = F.coalesce(file_date.cast("string"), F.lit("None"))
    version = F.nullif(schema_version, F.lit(""))
    job_key = F.concat_ws(":", F.lit("job"), job_id, event_type)
    return F.when(job_id != "", job_key).otherwise(
        F.concat_ws(":", F.lit("file_date"), date_str, event_type, version)
    )


def signals_to_alerts(signals: DataFrame) -> DataFrame:
    """Convert signals to alert rows with deduplication keys. Malformed metadata is treated as missing."""
    field_names = ("job_id", "file_date", "schema_version")
    metadata = F.col("metadata")
    key_fields = [
        F.when(is_json_object(metadata), metadata[name]) for name in field_names
    ]
    keyed = signals.withColumn(
        "metadata", json_members(metadata, field_names)
    ).withColumns(
        {
            "dedup_key": dedup_key(F.col("event_type"), *key_fields),
            "created_at": F.col("raised_at"),
        }
    )
    return keyed.select(*SIGNAL_COLUMNS)


def get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the earliest alert for each deduplication key."""
    return first_per_key(alerts, ["dedup_key"], ["created_at", "signal_id"])


def dedupe_signals(signals: DataFrame) -> DataFrame:
    """Keep the earliest signal for each deduplication key and count the others in `suppressed`."""
    keyed = signals_to_alerts(signals.distinct())
    earliest = F.min(
        F.struct("created_at", "signal_id", "event_type", "severity", "message")
    )
    alerts = keyed.groupBy("dedup_key").agg(
        earliest.alias("first"), (F.count("*") - 1).alias("suppressed")
    )
    return alerts.select("dedup_key", "first.*", "suppressed").select(
        *SIGNAL_COLUMNS, "suppressed"
    )


def as_alerts(
    findings: DataFrame, event_type: str, severity: str, message: Column
) -> DataFrame:
    """Convert rows with a `file_date` or a `job_id` to alerts, preserving any extra columns."""
    alert_columns = {
        "event_type": F.lit(event_type),
        "severity": F.lit(severity),
        "message": message,
    }
    alerts = conform_to_schema(
        findings.withColumns(alert_columns), FEED_ALERT_SCHEMA, keep_extra=True
    )
    key = dedup_key(F.col("event_type"), F.col("job_id"), F.col("file_date"), F.lit(""))
    return alerts.withColumns(
        {"dedup_key": key, "occurrences": F.coalesce("occurrences", F.lit(1))}
    )


def missing_file_alerts(
    files: DataFrame, arrival_column: str, first_day: date, last_day: date
) -> DataFrame:
    """Return an alert for each day in the date range, weekends included, on which no file arrived."""
    day_offsets = files.sparkSession.range(
        (last_day - first_day).days + 1, numPartitions=1
    )
    calendar = day_offsets.select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("file_date")
    )
    arrival_dates = files.select(
        F.col(arrival_column).cast("date").alias("file_date")
    ).distinct()
    message = F.format_string(
        "No file arrived on %s.", F.col("file_date").cast("string")
    )
    return as_alerts(
        calendar.join(arrival_dates, "file_date", "left_anti"),
        "FILE_MISSING",
        CRITICAL,
        message,
    )


def duplicate_file_alerts(classified: DataFrame) -> DataFrame:
    """Return an alert for each report date that has uploads classified as duplicates (not NEW)."""
    duplicates = (
        classified.filter(F.col("outcome") != NEW)
        .groupBy("file_date")
        .agg(F.count("*").alias("occurrences"))
    )
    message = F.format_string(
        "%d upload(s) repeated a file that was already received.", "occurrences"
    )
    return as_alerts(duplicates, HASH_REPEAT, WARNING, message)


def failed_run_alerts(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return an alert for each permanently failed run, with its file date if known."""
    failed_runs = runs.filter(F.col("status") == DEAD).selectExpr(
        "id AS job_id", "file_id"
    )
    joined = salted_join(
        failed_runs,
        catalog.selectExpr("id AS file_id", "file_date"),
        ["file_id"],
        "job_id",
        "left",
    )
    message = F.format_string("Run %s failed and will not be retried.", "job_id")
    return as_alerts(joined.drop("file_id"), "ETL_DEAD", CRITICAL, message)


def feed_alerts(
    uploads: DataFrame,
    catalog: DataFrame,
    runs: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return missing-file, duplicate-file and failed-run alerts. Expects uploads that aren't registered yet."""
    return (
        missing_file_alerts(uploads, "uploaded_at", first_day, last_day)
        .unionByName(duplicate_file_alerts(classify_uploads(uploads, catalog)))
        .unionByName(failed_run_alerts(runs, catalog))
    )


def stale_file_alerts(
    catalog: DataFrame,
    uploads: DataFrame | None = None,
    max_age_days: int = MAX_REPORT_AGE_DAYS,
    min_deliveries: int = MIN_STALE_DELIVERIES,
) -> DataFrame:
    """Warn on each arrival day with only stale reports, once `min_deliveries` consecutive deliveries are stale.

    A report is stale if it arrives more than `max_age_days` after its report date. Content resent under a
    new filename keeps the earliest report date seen for its hash. A single fresh report resets the streak.
    """
    files = catalog.select("hash_sha256", "file_date", "downloaded_at")
    if uploads is not None:
        files = files.union(
            add_upload_metadata(uploads).select(
                "hash_sha256", "file_date", "uploaded_at"
            )
        )
    deliveries = files.groupBy(
        "hash_sha256", F.col("downloaded_at").cast("date").alias("day")
    ).agg(F.min("file_date").alias("file_date"), F.count("*").alias("files"))
    dated = deliveries.withColumn(
        "content_date", F.min("file_date").over(Window.partitionBy("hash_sha256"))
    )
    daily = (
        dated.filter(F.col("day").isNotNull())
        .groupBy(F.col("day").alias("file_date"))
        .agg(
            F.sum("files").alias("occurrences"),
            F.max("content_date").alias("newest_report"),
        )
        .withColumn("age_days", F.datediff("file_date", "newest_report"))
    )
    # There is at most one row per calendar day here, so the unpartitioned window stays small.
    is_stale = F.col("age_days") > max_age_days
    streaks = daily.withColumn(
        "streak", F.count_if(~is_stale).over(Window.orderBy("file_date"))
    ).filter(is_stale)
    running_count = F.sum("occurrences").over(
        Window.partitionBy("streak").orderBy("file_date")
    )
    findings = streaks.withColumn("stale_in_a_row", running_count).filter(
        F.col("stale_in_a_row") >= min_deliveries
    )
    message = F.format_string(
        "%d outdated reports in a row; the day's newest is %d days old.",
        "stale_in_a_row",
        "age_days",
    )
    return as_alerts(findings.drop("streak"), "FILE_STALE", WARNING, message)


def divergence_warnings(digest: DataFrame) -> DataFrame:
    """Return one warning per `job_id` in a divergence digest, with the mismatch count and examples."""
    example = F.format_string(
        "%s %s: %s <> %s", "cnpj", "campo", "valor_banco", "valor_rf"
    )
    findings = digest.groupBy(
        "job_id", F.col("total_divergencias").alias("occurrences")
    ).agg(F.array_join(F.sort_array(F.collect_list(example)), "; ").alias("examples"))
    message = F.format_string(
        "%d field(s) disagree with the registry, such as %s", "occurrences", "examples"
    )
    return as_alerts(findings, "CNPJ_DIVERGENCIA", WARNING, message).drop("examples")
