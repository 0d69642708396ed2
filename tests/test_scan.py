"""Scan ids of file versions."""

from __future__ import annotations

from runaudit.operators import scan as S
from runaudit.sources.tables import Tables


def test_scan_ids_are_per_version_and_stable(spark, small_dir):
    def ids():
        t = Tables(spark, small_dir)
        rows = S.scan_logs(spark, t.scan_rules, t.log_files, t.log_lines, t.scan_marks, t.processed_files)
        return {(r.file_name, r.file_modified_at): r.logscan_id for r in rows.select("file_name", "file_modified_at", "logscan_id").distinct().collect()}

    first = ids()
    assert first and first == ids() and len(set(first.values())) == len(first)
