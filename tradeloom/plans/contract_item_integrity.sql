SELECT contract_id,
    CASE
        WHEN c.contract_id IS NULL THEN 'orphan_items'
        WHEN type IN ('item_exchange', 'auction') THEN if(items IS NULL, 'missing_items', NULL)
        WHEN items > 0 THEN 'unexpected_items'
    END AS problem,
    character_id, type, coalesce(items, 0) AS item_rows
FROM stored_contracts c
FULL JOIN (SELECT contract_id, count(*) AS items FROM stored_items GROUP BY ALL) USING (contract_id)
WHERE problem IS NOT NULL AND contract_id IS NOT NULL
