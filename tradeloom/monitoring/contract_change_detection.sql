WITH {{_delivery}}
SELECT cycle, contract_id, count(*) AS listings, l.known, bool_or(l.is_valid) AS has_valid,
    n.account_ord AS fetch_account_ord
FROM listings l LEFT JOIN new_contracts n USING (cycle, contract_id)
GROUP BY ALL
