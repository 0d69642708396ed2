-- Files each rule considers: current versions directly in its folder with a log extension.
WITH latest_files AS (
    SELECT file_path, modified_at, size_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC) AS rn
          FROM log_files)
    WHERE rn = 1
), manifest AS (
    SELECT r.system_type, r.log_file_path, c.file_path, c.modified_at, c.size_bytes
    FROM latest_files c
    JOIN (SELECT DISTINCT system_type, log_file_path FROM scan_rules) r
      ON regexp_extract(c.file_path, '^(.*)/[^/]*$', 1) = r.log_file_path
    WHERE regexp_matches(regexp_extract(c.file_path, '[^/]*$'), '\.(log|txt|csv|json|xml)$')
), marks AS (
    SELECT system_type, max(high_water) AS high_water FROM scan_marks GROUP BY system_type
), selected AS (
    SELECT m.* FROM manifest m LEFT JOIN marks k USING (system_type)
    WHERE k.high_water IS NULL OR m.modified_at > k.high_water
)
SELECT system_type, log_file_path, file_path, modified_at, size_bytes FROM manifest
