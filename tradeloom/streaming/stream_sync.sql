WITH {{_synced}}
SELECT *, (SELECT count(*) FROM synced_items i WHERE i.contract_id = c.contract_id) AS item_rows
FROM synced_contracts c
