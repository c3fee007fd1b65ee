WITH {{_traffic}},
waits AS (
    SELECT account_ord, received_at AS since, received_at + to_seconds(coalesce(reset_seconds, 60)) AS until
    FROM traffic WHERE status = 420 AND source <> 'names' AND coalesce(reset_seconds, 60) > 0
),
starts AS (
    SELECT DISTINCT since AS pause_start FROM waits w
    WHERE NOT EXISTS (FROM waits earlier WHERE earlier.since < w.since AND earlier.until >= w.since)
),
pauses AS (
    SELECT pause_start, max(until) AS pause_end, count(*) AS waits, count(DISTINCT account_ord) AS limited_accounts
    FROM waits ASOF JOIN starts ON since >= pause_start GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM traffic WHERE received_at > pause_start AND received_at < pause_end) AS responses_during
FROM pauses
