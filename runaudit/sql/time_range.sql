-- Stored rows without a line time or with one inside May 2025 (both ends inclusive).
SELECT logscan_id, file_name, line_number, line_timestamp, matching_line, scan_timestamp, system_type
FROM scan_results
WHERE line_timestamp IS NULL
   OR (line_timestamp >= TIMESTAMP '2025-05-01 00:00:00'
       AND line_timestamp <= TIMESTAMP '2025-05-31 23:59:59.999999')
