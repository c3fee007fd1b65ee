SELECT account_ord, character_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*)::INT AS cycles,
    max(cycle) = (SELECT max(cycle) FROM transaction_pages) AS ongoing
FROM (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER (PARTITION BY account_ord ORDER BY cycle) AS successes
    FROM ({{poll_outcomes}})
)
WHERE outcome <> 'ok'
GROUP BY account_ord, character_id, successes
