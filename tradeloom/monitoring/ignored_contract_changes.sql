WITH {{_synced}},
compared AS (
    SELECT contract_id, r.cycle, r.arrival = l.arrival AS is_last, to_json(r) AS reported, to_json(k) AS kept,
        unnest(json_keys(to_json(k))) AS column_name
    FROM contract_records r JOIN kept_contracts k USING (contract_id) JOIN last_contracts l USING (contract_id)
)
SELECT contract_id, column_name, count(*) AS differing_records, min(cycle) AS first_cycle,
    bool_or(is_last) AS still_differs
FROM compared
WHERE column_name NOT IN ('character_id', 'status', 'acceptor_id', 'date_accepted', 'date_completed')
    AND (reported ->> column_name) IS DISTINCT FROM (kept ->> column_name)
GROUP BY ALL
