WITH midnights AS (
    SELECT *, unnest(generate_series(
        date_issued::DATE::TIMESTAMP, (SELECT max(date_issued) FROM stored_contracts), INTERVAL 1 DAY
    )) AS midnight
    FROM stored_contracts
    WHERE character_id IS NOT NULL AND coalesce(status, '') NOT IN ('deleted', 'rejected', 'cancelled')
)
SELECT character_id, midnight::DATE AS open_day, count(*) AS open_contracts,
    coalesce(sum(price), 0) AS open_price, coalesce(sum(reward), 0) AS open_reward
FROM midnights
WHERE midnight >= date_issued AND coalesce(midnight < least(date_accepted, date_expired), true)
GROUP BY ALL
