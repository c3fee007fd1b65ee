WITH medians AS (
    SELECT type_id, date_trunc('month', date)::DATE AS trade_month, location_id, is_buy_order,
        quantile_disc(unit_price, 0.5) AS price
    FROM stored_transactions
    WHERE date IS NOT NULL AND type_id IS NOT NULL AND location_id IS NOT NULL AND unit_price > 0
    GROUP BY ALL
)
SELECT type_id, trade_month,
    first(location_id ORDER BY price, location_id) FILTER (is_buy_order) AS buy_location_id,
    min(price) FILTER (is_buy_order) AS buy_price,
    first(location_id ORDER BY price DESC, location_id) FILTER (NOT is_buy_order) AS sell_location_id,
    max(price) FILTER (NOT is_buy_order) AS sell_price,
    sell_price / buy_price AS price_ratio
FROM medians
GROUP BY type_id, trade_month
HAVING price_ratio IS NOT NULL
