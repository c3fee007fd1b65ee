WITH couriers AS (
    SELECT *, CASE WHEN status = 'finished' AND date_completed >= date_accepted
        THEN (epoch_us(date_completed) - epoch_us(date_accepted)) // 1000000 END AS haul_seconds
    FROM stored_contracts WHERE type = 'courier' AND start_location_id IS NOT NULL AND end_location_id IS NOT NULL
)
SELECT start_location_id, end_location_id, count(*) AS contracts,
    count(*) FILTER (status = 'finished') AS finished, count(*) FILTER (status = 'failed') AS failed,
    sum(reward) FILTER (reward > 0 AND volume > 0)
        / sum(volume) FILTER (reward > 0 AND volume > 0) AS reward_per_volume,
    quantile_disc(haul_seconds, 0.5) AS median_haul_seconds,
    count(*) FILTER (days_to_complete > 0 AND haul_seconds > days_to_complete::BIGINT * 86400) AS overdue,
    coalesce(sum(collateral) FILTER (status = 'failed'), 0) AS lost_collateral
FROM couriers
GROUP BY ALL
