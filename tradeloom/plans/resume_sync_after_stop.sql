WITH {{_synced}}
SELECT contract_id, c.contract_id IS NOT NULL AS has_contract, status,
    count(record_id) AS item_rows, coalesce(sum(quantity), 0)::BIGINT AS item_quantity
FROM synced_contracts c FULL JOIN synced_items USING (contract_id)
WHERE contract_id IS NOT NULL
GROUP BY ALL
