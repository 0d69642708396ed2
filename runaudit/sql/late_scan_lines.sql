-- Rows stored more than a day after their session's first stored row.
WITH firsts AS (
    SELECT logscan_id, min(scan_timestamp) AS first_scan FROM scan_results GROUP BY logscan_id
)
SELECT r.logscan_id, r.line_number, r.scan_timestamp, f.first_scan,
       CAST(floor((epoch_us(r.scan_timestamp) - epoch_us(f.first_scan)) / 1000000) AS BIGINT) AS delay_s
FROM scan_results r JOIN firsts f USING (logscan_id)
WHERE epoch_us(r.scan_timestamp) - epoch_us(f.first_scan) > 24 * 3600 * 1000000::BIGINT
