"""SQL equivalents of the upload registration and archive queries. Workbook parsing can't be expressed in SQL."""

from __future__ import annotations

REGISTER_UPLOADS = r"""
    SELECT *, CASE
        WHEN EXISTS (FROM file_catalog c WHERE c.file_date = u.file_date AND c.hash_sha256 = u.hash_sha256) THEN 'KNOWN'
        WHEN row_number() OVER (PARTITION BY file_date, hash_sha256 ORDER BY uploaded_at, upload_id) = 1 THEN 'NEW'
        ELSE 'REPEAT' END AS outcome
    FROM (
        SELECT upload_id, filename, uploaded_at, sha256(content) AS hash_sha256,
            CAST(coalesce(try_strptime(named[:6] || '20' || named[7:], '%d.%m.%Y'), uploaded_at) AS DATE) AS file_date,
            strftime(uploaded_at, '%Y/%m/%d/') || filename AS minio_path
        FROM (SELECT *, regexp_extract(filename, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') AS named FROM report_uploads)) u"""

ARCHIVE_UPLOADS = """
    SELECT upload_id,
        upload_id || '_' || right(regexp_replace(filename, '[^A-Za-z0-9._-]', '_', 'g'), 200) AS archived_as,
        octet_length(content) AS size, sha256(content) AS hash_sha256
    FROM report_uploads"""
