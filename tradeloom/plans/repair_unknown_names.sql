WITH {{_directory}},
stored AS (
    SELECT 'market_transactions' AS table_name, transaction_id AS row_id, type_id, type_name AS old_name
    FROM stored_transactions
    UNION ALL SELECT 'contract_items', record_id, type_id, type_name FROM stored_items
)
SELECT table_name, row_id, type_id, name IS NOT NULL AS repaired, coalesce(name, old_name) AS type_name
FROM stored LEFT JOIN directory USING (type_id)
WHERE old_name = 'Unknown (' || type_id || ')'
