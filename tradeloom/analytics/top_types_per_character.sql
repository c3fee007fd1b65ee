WITH {{_directory}},
types AS (
    SELECT character_id, type_id, count(*) AS trades, sum(floor(unit_price * quantity + 0.5)) AS turnover
    FROM stored_transactions
    WHERE character_id IS NOT NULL AND type_id IS NOT NULL AND unit_price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT character_id, row_number() OVER (PARTITION BY character_id ORDER BY turnover DESC, type_id)::INT AS place,
    type_id, {{_type_name}} AS type_name, trades, turnover,
    turnover / nullif(sum(turnover) OVER (PARTITION BY character_id), 0) AS share
FROM types LEFT JOIN directory USING (type_id)
QUALIFY place <= 5
