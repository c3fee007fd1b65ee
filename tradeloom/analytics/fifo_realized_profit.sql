WITH RECURSIVE {{_ledger}},
lots AS MATERIALIZED (
    SELECT *, sum(moved) OVER (PARTITION BY character_id, type_id, is_buy_order ORDER BY turn) AS last_unit
    FROM trades JOIN ledger USING (character_id, type_id, turn)
),
costs AS (
    SELECT character_id, type_id, sum(b.unit_price * greatest(
        least(b.last_unit, s.last_unit) - greatest(b.last_unit - b.moved, s.last_unit - s.moved), 0
    )) AS matched_cost
    FROM lots b JOIN lots s USING (character_id, type_id)
    WHERE b.is_buy_order AND NOT s.is_buy_order
    GROUP BY ALL
)
SELECT character_id, type_id,
    sum(if(is_buy_order, 0, moved))::BIGINT AS matched_units,
    sum(quantity - moved)::BIGINT AS unmatched_units,
    arg_max(stock, turn) AS left_units,
    sum(if(is_buy_order, 0, moved * unit_price)) AS proceeds,
    coalesce(max(matched_cost), 0) AS cost,
    proceeds - cost AS profit
FROM lots LEFT JOIN costs USING (character_id, type_id)
GROUP BY character_id, type_id
