WITH RECURSIVE offered AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY type_id) / count(DISTINCT contract_id) OVER () AS type_support,
        count(DISTINCT contract_id) OVER () AS baskets
    FROM (
        SELECT DISTINCT contract_id, type_id FROM stored_items
        WHERE is_included AND contract_id IS NOT NULL AND type_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY type_id) >= greatest(5, baskets / 500)
),
bundles AS (
    SELECT contract_id, baskets, [type_id] AS members, type_support AS by_chance FROM offered
    UNION ALL
    SELECT contract_id, b.baskets, list_append(members, type_id), by_chance * type_support
    FROM bundles b JOIN offered USING (contract_id)
    WHERE type_id > members[-1] AND len(members) < 4
    QUALIFY count(*) OVER (PARTITION BY members, type_id) >= greatest(5, b.baskets / 500)
)
SELECT array_to_string(members, ',') AS bundle, len(members)::INT AS types, count(*) AS contracts,
    count(*) / max(baskets) AS support, support / max(by_chance) AS lift
FROM bundles
WHERE len(members) > 1
GROUP BY members
