WITH {{_delivery}},
periods AS (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, received_at) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS period_start
    FROM distinct_responses
)
SELECT feed, period_start, count(*) AS responses,
    count(*) FILTER (status = 200) AS ok,
    count(*) FILTER (status = 420) AS limited,
    count(*) FILTER (status IS NULL) AS network_errors,
    count(*) FILTER (status NOT IN (200, 420)) AS other_errors,
    sum(if(status = 420, coalesce(reset_seconds, 60), 0))::BIGINT AS wait_seconds
FROM periods
GROUP BY ALL
