-- Listed file versions whose size differs from the UTF-8 bytes of their lines.
WITH content AS (
    SELECT file_path, modified_at, count(*) AS line_count, sum(strlen(line) + 1) AS content_bytes
    FROM log_lines GROUP BY file_path, modified_at
)
SELECT f.file_path, f.modified_at, f.size_bytes,
       CAST(coalesce(c.line_count, 0) AS BIGINT) AS line_count,
       CAST(coalesce(c.content_bytes, 0) AS BIGINT) AS content_bytes,
       CASE WHEN coalesce(c.line_count, 0) = 0 AND f.size_bytes > 0 THEN 'vanished' ELSE 'mismatch' END AS status
FROM log_files f LEFT JOIN content c USING (file_path, modified_at)
WHERE f.size_bytes <> coalesce(c.content_bytes, 0)
