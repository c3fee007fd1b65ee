WITH marked AS (
    SELECT *, if(unit_price > 0 AND quantity > 0, unit_price * quantity, 0) AS value,
        date >= lag(date) OVER (PARTITION BY character_id ORDER BY date) + INTERVAL 30 MINUTE AS follows_pause
    FROM stored_transactions WHERE character_id IS NOT NULL AND date IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY character_id ORDER BY date) AS session FROM marked
)
SELECT character_id, min(date) AS session_start, max(date) AS session_end, count(*) AS trades,
    sum(if(is_buy_order, value, 0)) AS bought, sum(if(NOT is_buy_order, value, 0)) AS sold
FROM numbered
GROUP BY character_id, session
