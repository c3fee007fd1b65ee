WITH {{_delivery}}
SELECT cycle, account_ord, count(DISTINCT type_id) AS requested, count(DISTINCT type_id) FILTER (is_named) AS resolved,
    resolved / nullif(requested, 0) AS coverage, count(*) FILTER (is_valid AND is_named IS NULL) AS unnamed_records
FROM delivered LEFT JOIN (FROM poll_names WHERE lookup_feed = 'transactions') USING (cycle, account_ord, type_id)
WHERE feed = 'transactions'
GROUP BY cycle, account_ord
