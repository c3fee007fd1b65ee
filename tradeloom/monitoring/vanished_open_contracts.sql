WITH {{_synced}},
checked AS (
    SELECT character_id, max(cycle) AS checked_cycle FROM scans WHERE feed = 'contracts' AND delivers GROUP BY ALL
),
seen AS (SELECT contract_id, max(cycle) AS last_seen_cycle FROM listings GROUP BY ALL)
SELECT contract_id, character_id, status, date_expired, checked_cycle, last_seen_cycle
FROM synced_contracts JOIN checked USING (character_id) LEFT JOIN seen USING (contract_id)
WHERE status IN ('outstanding', 'in_progress') AND (last_seen_cycle IS NULL OR last_seen_cycle < checked_cycle)
