WITH {{_delivery}}
SELECT * EXCLUDE (response_id) FROM item_records SEMI JOIN (FROM answers WHERE feed = 'items') USING (response_id)
