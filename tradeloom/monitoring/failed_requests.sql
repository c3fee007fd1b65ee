WITH {{_delivery}}
SELECT feed, cycle, account_ord, character_id, page_no, NULL::BIGINT AS contract_id, status, verdict
FROM (
    SELECT *, last_page AS page_no FROM scans WHERE verdict <> 'complete'
    QUALIFY row_number() OVER (PARTITION BY cycle, account_ord ORDER BY feed DESC) = 1
)
LEFT JOIN answers USING (feed, cycle, account_ord, page_no)
UNION ALL
SELECT 'items', cycle, account_ord, character_id, NULL, contract_id, status, 'failed'
FROM new_contracts LEFT JOIN (FROM answers WHERE feed = 'items') USING (cycle, account_ord, contract_id)
WHERE records IS NULL AND status IS DISTINCT FROM 404
