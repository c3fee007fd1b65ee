traffic AS (
    SELECT DISTINCT source, response_id, cycle, account_ord, received_at, status, reset_seconds FROM (
        SELECT 'transactions' AS source, * FROM transaction_pages
        UNION ALL BY NAME SELECT 'contracts' AS source, * FROM contract_pages
        UNION ALL BY NAME SELECT 'items' AS source, * FROM item_responses
        UNION ALL BY NAME SELECT 'names' AS source, * FROM name_responses
    )
)
