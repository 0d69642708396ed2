-- Files stored under two or more scan ids, with their scan period and row count.
SELECT file_name,
       count(DISTINCT logscan_id) AS scans,
       min(scan_timestamp) AS first_scan,
       max(scan_timestamp) AS last_scan,
       count(*) AS rows
FROM scan_results
GROUP BY file_name
HAVING count(DISTINCT logscan_id) >= 2
