WITH {{_synced}}
SELECT 'transactions' AS feed, transaction_id AS record_key, count(DISTINCT r.character_id) AS characters,
    count(*) AS listings, s.character_id AS owner_id, count(DISTINCT r.is_buy_order) = 2 AS both_sides
FROM transaction_records r JOIN synced_transactions s USING (transaction_id)
GROUP BY ALL HAVING characters > 1
UNION ALL
SELECT 'contracts', contract_id, count(DISTINCT r.character_id) AS characters, count(*), s.character_id, NULL
FROM contract_records r JOIN synced_contracts s USING (contract_id)
GROUP BY ALL HAVING characters > 1
