WITH {{_delivery}}
SELECT feed, response_id, pos, field, record_key, text AS raw_text
FROM delivered JOIN field_values USING (feed, response_id, pos)
WHERE is_valid AND kind = 'date' AND text IS NOT NULL AND clock IS NULL AND (is_required OR text <> '')
