WITH {{_synced}}
FROM synced_transactions
