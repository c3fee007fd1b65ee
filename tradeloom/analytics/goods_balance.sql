WITH exchanged AS (
    SELECT issuer_id, acceptor_id, type_id, date_completed, quantity, is_included
    FROM stored_items JOIN stored_contracts USING (contract_id)
    WHERE status = 'finished' AND is_included IS NOT NULL
),
moves(character_id, type_id, date, quantity, way) AS (
    SELECT character_id, type_id, date, quantity, if(is_buy_order, 'bought', 'sold')
    FROM stored_transactions WHERE is_buy_order IS NOT NULL
    UNION ALL SELECT issuer_id, type_id, date_completed, quantity, if(is_included, 'given', 'received') FROM exchanged
    UNION ALL SELECT acceptor_id, type_id, date_completed, quantity, if(is_included, 'received', 'given') FROM exchanged
),
running AS (
    SELECT *, if(way IN ('bought', 'received'), quantity, -quantity) AS net,
        sum(net) OVER (PARTITION BY character_id, type_id ORDER BY date) AS balance
    FROM moves SEMI JOIN accounts USING (character_id)
    WHERE type_id IS NOT NULL AND date IS NOT NULL AND quantity > 0
)
SELECT character_id, type_id,
    sum(if(way = 'bought', quantity, 0))::BIGINT AS bought, sum(if(way = 'sold', quantity, 0))::BIGINT AS sold,
    sum(if(way = 'received', quantity, 0))::BIGINT AS received, sum(if(way = 'given', quantity, 0))::BIGINT AS given,
    sum(net)::BIGINT AS net_units, greatest(-min(balance), 0)::BIGINT AS unexplained_units
FROM running GROUP BY ALL
