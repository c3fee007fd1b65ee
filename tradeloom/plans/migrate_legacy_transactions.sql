WITH {{_synced}}
FROM last_transactions
UNION ALL BY NAME
FROM legacy_transactions ANTI JOIN last_transactions USING (transaction_id)
