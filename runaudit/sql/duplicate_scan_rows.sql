-- Rows stored more than once (all columns equal, NULL equal to NULL).
SELECT logscan_id, file_name, line_number, line_timestamp, matching_line, scan_timestamp, system_type,
       count(*) AS copies
FROM scan_results
GROUP BY ALL
HAVING count(*) >= 2
