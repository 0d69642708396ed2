-- Audit rows whose session has no stored lines any more.
SELECT logscan_id, file_name, task_name, run_status, lastupdated
FROM audit_log a
WHERE NOT EXISTS (SELECT 1 FROM scan_results r WHERE r.logscan_id = a.logscan_id)
