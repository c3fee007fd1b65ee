SELECT transaction_id, character_id, type_id, unit_price, quantile_disc(unit_price, 0.5) OVER market AS median_price,
    unit_price / median_price AS price_ratio, if(price_ratio > 10, 'high', 'low') AS direction
FROM stored_transactions
WHERE date IS NOT NULL AND type_id IS NOT NULL AND unit_price > 0
WINDOW market AS (PARTITION BY type_id, date_trunc('month', date))
QUALIFY count(*) OVER market >= 5 AND (price_ratio > 10 OR price_ratio < 0.1)
