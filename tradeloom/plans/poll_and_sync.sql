-- Polling a recording again delivers what it delivers, but for the polls whose sign-in was not granted.
WITH not_granted AS (
    FROM sign_in_responses
    QUALIFY row_number() OVER (PARTITION BY cycle, account_ord ORDER BY response_id) = 1
        AND NOT coalesce(status < 400 AND has_token, false)
),
transaction_pages AS (FROM main.transaction_pages ANTI JOIN not_granted USING (cycle, account_ord)),
{{_totals}}
FROM totals
