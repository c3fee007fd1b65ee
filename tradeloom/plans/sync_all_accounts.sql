WITH {{_synced}},
events AS (
    SELECT 'market_transactions' AS table_name, cycle, previous IS NULL AS is_new FROM transaction_versions
    UNION ALL SELECT 'contracts', cycle, previous IS NULL FROM contract_versions
    UNION ALL SELECT 'contract_items', NULL, true FROM stored_items
    UNION ALL
    SELECT 'contract_items', min(i.cycle), true
    FROM item_records i JOIN new_contracts USING (response_id) ANTI JOIN stored_items USING (record_id)
    GROUP BY record_id
),
cells AS (
    SELECT cycle, unnest(['market_transactions', 'contracts', 'contract_items']) AS table_name
    FROM (SELECT DISTINCT cycle FROM transaction_pages)
)
SELECT c.cycle, table_name,
    count(*) FILTER (e.cycle = c.cycle AND is_new) AS inserted,
    count(*) FILTER (e.cycle = c.cycle AND NOT is_new) AS updated,
    count(*) FILTER (is_new AND (e.cycle IS NULL OR e.cycle <= c.cycle)) AS total_rows
FROM cells c LEFT JOIN events e USING (table_name)
GROUP BY ALL
