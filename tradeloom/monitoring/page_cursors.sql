WITH {{_delivery}}
SELECT a.cycle, a.account_ord, a.page_no, from_id, count(pos) AS records,
    min(record_key) AS min_id, max(record_key) AS max_id,
    if(count(pos) >= 2500, min(record_key), NULL) AS next_from_id,
    count(*) FILTER (record_key >= from_id) AS overlap
FROM answers a LEFT JOIN records USING (feed, response_id)
WHERE feed = 'transactions' AND a.records IS NOT NULL
GROUP BY ALL
