WITH RECURSIVE {{_ledger}},
market AS (SELECT type_id, last(unit_price ORDER BY date, transaction_id) AS market_price FROM trades GROUP BY ALL)
SELECT character_id, type_id, stock AS units, avg_cost, stock * avg_cost AS book_value,
    market_price, stock * market_price AS market_value
FROM ledger JOIN market USING (type_id)
QUALIFY turn = max(turn) OVER (PARTITION BY character_id, type_id) AND stock > 0
