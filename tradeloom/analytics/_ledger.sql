-- Each position's trades taken one at a time, with the stock and average cost after each.
trades AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY character_id, type_id ORDER BY date, transaction_id) AS turn
    FROM stored_transactions
    WHERE character_id IS NOT NULL AND type_id IS NOT NULL AND date IS NOT NULL AND is_buy_order IS NOT NULL
        AND unit_price > 0 AND quantity > 0
),
ledger AS (
    SELECT DISTINCT character_id, type_id, 0::BIGINT AS turn, 0::BIGINT AS stock, 0::DOUBLE AS avg_cost,
        0::BIGINT AS moved
    FROM trades
    UNION ALL
    SELECT t.character_id, t.type_id, t.turn,
        if(is_buy_order, stock + quantity, greatest(stock - quantity, 0)),
        if(is_buy_order, (stock * avg_cost + quantity * unit_price) / (stock + quantity), avg_cost),
        if(is_buy_order, quantity, least(stock, quantity))
    FROM ledger l JOIN trades t ON t.character_id = l.character_id AND t.type_id = l.type_id AND t.turn = l.turn + 1
)
