SELECT ['type', 'location', 'month', 'total'][bit_count(grouping(trade_month, location_id, type_id)) + 1] AS level,
    trade_month, location_id, type_id, count(*) AS trades,
    sum(if(is_buy_order, unit_price * quantity, 0)) AS bought, sum(if(is_buy_order, 0, unit_price * quantity)) AS sold,
    count(DISTINCT character_id) AS characters
FROM (SELECT *, date_trunc('month', date)::DATE AS trade_month FROM stored_transactions)
WHERE is_buy_order IS NOT NULL AND unit_price > 0 AND quantity > 0
GROUP BY ROLLUP (trade_month, location_id, type_id)
HAVING trades > 0
