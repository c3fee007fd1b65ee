WITH {{_synced}}
FROM synced_transactions
LEFT JOIN (SELECT transaction_id, max(cycle) AS last_cycle FROM transaction_records GROUP BY ALL) USING (transaction_id)
