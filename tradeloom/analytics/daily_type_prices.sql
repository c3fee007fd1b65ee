WITH days AS (
    SELECT type_id, date::DATE AS trade_day,
        first(unit_price ORDER BY date, transaction_id) AS open_price, max(unit_price) AS high_price,
        min(unit_price) AS low_price, last(unit_price ORDER BY date, transaction_id) AS close_price,
        count(*) AS trades, sum(quantity)::BIGINT AS units, sum(unit_price * quantity) AS turnover
    FROM stored_transactions
    WHERE date IS NOT NULL AND type_id IS NOT NULL AND unit_price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT *, turnover / units AS avg_price, sum(turnover) OVER recent / sum(units) OVER recent AS avg_price_30d
FROM days
WINDOW recent AS (PARTITION BY type_id ORDER BY trade_day RANGE INTERVAL 29 DAY PRECEDING)
