WITH {{_synced}}
FROM synced_contracts
