WITH RECURSIVE votes AS MATERIALIZED (
    SELECT acceptor_id, issuer_id FROM stored_contracts
    WHERE status = 'finished' AND issuer_id <> 0 AND acceptor_id <> 0 AND issuer_id <> acceptor_id
),
characters AS MATERIALIZED (
    SELECT character_id, count(*) FILTER (receives) AS votes_received, count(*) FILTER (NOT receives) AS votes_given,
        count(*) OVER () AS n
    FROM (SELECT unnest([issuer_id, acceptor_id]) AS character_id, unnest([true, false]) AS receives FROM votes)
    GROUP BY character_id
),
scores AS (
    SELECT character_id, 1 / n AS score, 0 AS iteration FROM characters
    UNION ALL
    SELECT receiver, 0.15 / max(n) + 0.85 * (sum(given) + sum(sum(unspent)) OVER () / max(n)), iteration + 1
    FROM (
        SELECT iteration, n, unnest([character_id, issuer_id]) AS receiver,
            unnest([0, score / votes_given]) AS given, if(votes_given = 0, score, 0) AS unspent
        FROM scores JOIN characters USING (character_id) LEFT JOIN votes ON acceptor_id = character_id
    )
    WHERE receiver IS NOT NULL AND iteration < 20
    GROUP BY receiver, iteration
)
SELECT character_id, score, votes_received, votes_given
FROM scores JOIN characters USING (character_id)
WHERE iteration = 20
