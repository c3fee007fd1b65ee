WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([issuer_id, acceptor_id]) AS character_id, unnest([acceptor_id, issuer_id]) AS partner_id
    FROM stored_contracts WHERE issuer_id <> 0 AND acceptor_id <> 0 AND issuer_id <> acceptor_id
),
reached AS (
    SELECT character_id, character_id AS origin FROM links GROUP BY ALL HAVING character_id < min(partner_id)
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (character_id) WHERE partner_id > origin
)
SELECT character_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, partners
FROM (SELECT character_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT character_id, count(*) AS partners FROM links GROUP BY ALL) USING (character_id)
