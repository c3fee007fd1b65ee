WITH payments AS (
    SELECT if(is_buy_order, character_id, NULL) AS payer, if(is_buy_order, NULL, character_id) AS payee,
        date, unit_price * quantity AS amount
    FROM stored_transactions WHERE is_buy_order IS NOT NULL AND unit_price > 0 AND quantity > 0
    UNION ALL SELECT acceptor_id, issuer_id, date_completed, price FROM stored_contracts WHERE status = 'finished'
    UNION ALL SELECT issuer_id, acceptor_id, date_completed, reward FROM stored_contracts WHERE status = 'finished'
),
days AS (
    SELECT character_id, date::DATE AS flow_day, sum(if(pays, 0, amount)) AS received, sum(if(pays, amount, 0)) AS paid
    FROM (SELECT *, unnest([payer, payee]) AS character_id, unnest([true, false]) AS pays FROM payments)
    WHERE amount > 0 AND date IS NOT NULL AND character_id IN (SELECT character_id FROM accounts)
    GROUP BY ALL
)
SELECT *, sum(received) OVER so_far AS received_to_date, sum(paid) OVER so_far AS paid_to_date,
    received_to_date - paid_to_date AS net_to_date
FROM days
WINDOW so_far AS (PARTITION BY character_id ORDER BY flow_day)
