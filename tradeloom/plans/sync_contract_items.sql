WITH {{_synced}}
FROM synced_items
