WITH RECURSIVE {{_delivery}},
steps AS MATERIALIZED (
    SELECT cycle, account_ord, from_id, response_id, records, min_id
    FROM responses LEFT JOIN smallest_ids USING (feed, response_id)
    WHERE feed = 'transactions' AND status IS DISTINCT FROM 420
    QUALIFY row_number() OVER (PARTITION BY cycle, account_ord, from_id ORDER BY response_id) = 1
),
cursors AS (
    SELECT DISTINCT cycle, account_ord, NULL::BIGINT AS sent, 1 AS step FROM transaction_pages
    UNION ALL
    SELECT cycle, account_ord, min_id, step + 1 FROM cursors JOIN steps USING (cycle, account_ord)
    WHERE from_id IS NOT DISTINCT FROM sent AND records >= 2500 AND min_id IS NOT NULL
        AND (sent IS NULL OR min_id < sent)
),
walked AS (
    SELECT c.*, response_id, records FROM cursors c
    LEFT JOIN steps s ON s.cycle = c.cycle AND s.account_ord = c.account_ord AND from_id IS NOT DISTINCT FROM sent
),
walks AS (
    SELECT cycle, account_ord, step AS requests, sent AS last_from_id,
        CASE WHEN records IS NULL THEN 'failed' WHEN records < 2500 THEN 'complete' ELSE 'stalled' END AS outcome
    FROM walked QUALIFY step = max(step) OVER (PARTITION BY cycle, account_ord)
)
SELECT cycle, account_ord, outcome, requests, last_from_id,
    count(pos) FILTER (outcome = 'complete') AS records,
    count(DISTINCT record_key) FILTER (outcome = 'complete') AS distinct_ids
FROM walks JOIN walked USING (cycle, account_ord)
LEFT JOIN (SELECT response_id, pos, record_key FROM records WHERE feed = 'transactions') USING (response_id)
GROUP BY ALL
