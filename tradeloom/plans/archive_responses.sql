WITH {{_delivery}}
SELECT feed, cycle, count(*) AS responses,
    count(*) FILTER (body IS NULL) AS null_bodies, count(*) FILTER (body = '') AS empty_bodies,
    coalesce(sum(length(body)), 0)::BIGINT AS body_chars, coalesce(sum(records), 0)::BIGINT AS records,
    max(received_at) AS last_received_at
FROM responses
GROUP BY ALL
