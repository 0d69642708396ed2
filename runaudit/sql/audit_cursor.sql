-- The audit mark after the next batch: its greatest (latest scan time, id), else the mark.
WITH m AS (
    SELECT scan_timestamp AS s, logscan_id AS i
    FROM audit_marks
    ORDER BY marked_at DESC, scan_timestamp DESC, logscan_id DESC
    LIMIT 1
), mark AS (
    SELECT coalesce((SELECT s FROM m), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS s,
           coalesce((SELECT i FROM m), '') AS i
), pending AS (
    SELECT r.logscan_id, max(r.scan_timestamp) AS max_ts
    FROM scan_results r, mark
    WHERE r.scan_timestamp >= mark.s
    GROUP BY r.logscan_id
    HAVING max(r.scan_timestamp) > any_value(mark.s)
        OR (max(r.scan_timestamp) = any_value(mark.s) AND r.logscan_id > any_value(mark.i))
), batch AS (SELECT logscan_id, max_ts FROM pending ORDER BY max_ts, logscan_id LIMIT 100), top AS (SELECT max_ts, logscan_id FROM batch ORDER BY max_ts DESC, logscan_id DESC LIMIT 1)
SELECT coalesce((SELECT max_ts FROM top), (SELECT s FROM mark)) AS scan_timestamp, coalesce((SELECT logscan_id FROM top), (SELECT i FROM mark)) AS logscan_id
