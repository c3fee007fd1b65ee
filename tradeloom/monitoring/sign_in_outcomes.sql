WITH {{_traffic}},
first_responses AS (
    SELECT *, count(*) OVER (PARTITION BY cycle, account_ord) - 1 AS extra
    FROM (SELECT DISTINCT * FROM sign_in_responses)
    QUALIFY row_number() OVER (PARTITION BY cycle, account_ord ORDER BY response_id) = 1
),
outcomes AS (
    SELECT cycle, account_ord, character_id,
        CASE
            WHEN response_id IS NULL THEN 'no_response' WHEN status IS NULL THEN 'network_error'
            WHEN status IN (420, 429) THEN 'rate_limited' WHEN status >= 500 THEN 'outage'
            WHEN status >= 400 THEN 'refused' WHEN has_token IS NOT TRUE THEN 'no_token' ELSE 'granted'
        END AS outcome,
        status, error, coalesce(extra, 0) AS extra_sign_ins,
        if(outcome = 'granted', received_at + to_seconds(expires_in), NULL) AS expires_at
    FROM (FROM accounts, (SELECT DISTINCT cycle FROM sign_in_responses))
    LEFT JOIN first_responses USING (cycle, account_ord)
)
SELECT *, (
    SELECT count(*) FROM traffic t
    WHERE source <> 'names' AND t.cycle = o.cycle AND t.account_ord = o.account_ord AND t.received_at >= o.expires_at
) AS responses_after_expiry
FROM outcomes o
