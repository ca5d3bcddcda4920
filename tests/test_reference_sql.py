"""Queries that have reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, dicts_as_rows, rows_of
from quillstack.plans import mail_jobs, snapshot_jobs
from sql_compare import duckdb_rows

CASES = [
    (mail_jobs.email_headers_job, mail_jobs.EMAIL_HEADERS_SQL, ["mail_messages"]),
    (mail_jobs.email_recipients_job, mail_jobs.EMAIL_RECIPIENTS_SQL, ["mail_messages"]),
    (snapshot_jobs.scan_snapshot_files_job, snapshot_jobs.SCAN_SNAPSHOT_FILES_SQL, ["tab_snapshots"]),
    (snapshot_jobs.snapshot_urls_job, snapshot_jobs.SNAPSHOT_URLS_SQL, ["tab_snapshots"]),
    (snapshot_jobs.read_url_lines_job, snapshot_jobs.READ_URL_LINES_SQL, ["tab_snapshots"]),
    (snapshot_jobs.read_url_array_job, snapshot_jobs.READ_URL_ARRAY_SQL, ["tab_snapshots"]),
    (snapshot_jobs.read_tab_array_job, snapshot_jobs.READ_TAB_ARRAY_SQL, ["tab_snapshots"]),
]


@pytest.mark.parametrize("folder_name", ["tiny", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder_name, job, sql, tables):
    folder = request.getfixturevalue(folder_name)
    cols, expected = duckdb_rows(folder, sql, tables)
    assert_same(rows_of(job(spark, folder), cols), dicts_as_rows(expected, cols))
