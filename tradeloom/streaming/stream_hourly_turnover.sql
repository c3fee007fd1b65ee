WITH {{_synced}}
SELECT date_trunc('hour', date) AS trade_hour, location_id, count(*) AS trades, sum(quantity)::BIGINT AS units,
    sum(if(is_buy_order, unit_price * quantity, 0)) AS bought, sum(if(is_buy_order, 0, unit_price * quantity)) AS sold
FROM last_transactions
WHERE date IS NOT NULL AND location_id IS NOT NULL AND is_buy_order IS NOT NULL AND unit_price > 0 AND quantity > 0
GROUP BY ALL
