WITH {{_delivery}},
checked AS (
    SELECT feed, response_id FROM delivered_pages UNION ALL SELECT feed, response_id FROM answers WHERE feed = 'items'
)
SELECT feed, response_id, pos, record_key, fault.reason, fault.field
FROM records JOIN checked USING (feed, response_id)
WHERE NOT is_valid
