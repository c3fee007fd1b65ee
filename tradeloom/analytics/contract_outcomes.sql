SELECT date_trunc('month', date_issued)::DATE AS issue_month, coalesce(type, 'unknown') AS type,
    count(*) AS issued, count(date_accepted) AS accepted, count(*) FILTER (status = 'finished') AS finished,
    accepted / issued AS acceptance_rate, coalesce(sum(price) FILTER (status = 'finished'), 0) AS finished_price,
    quantile_disc((epoch_us(date_accepted) - epoch_us(date_issued)) // 1000000, 0.5)
        FILTER (date_accepted >= date_issued) AS median_wait_seconds
FROM stored_contracts
WHERE date_issued IS NOT NULL
GROUP BY 1, 2
