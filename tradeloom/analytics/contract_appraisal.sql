WITH quotes AS (
    SELECT type_id, date, arg_max(unit_price, transaction_id) AS unit_price
    FROM stored_transactions WHERE unit_price > 0 AND date IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT contract_id, price, is_included,
        if(quantity > 0 AND is_included IS NOT NULL, quantity * unit_price, NULL) AS value
    FROM stored_contracts JOIN stored_items i USING (contract_id)
    ASOF LEFT JOIN quotes q ON q.type_id = i.type_id AND date_issued >= q.date
    WHERE type IN ('item_exchange', 'auction') AND date_issued IS NOT NULL
)
SELECT contract_id, count(*) AS item_rows, count(*) - count(value) AS unpriced_rows,
    coalesce(sum(value) FILTER (is_included), 0) AS offered_value,
    coalesce(sum(value) FILTER (NOT is_included), 0) AS asked_value,
    price, if(unpriced_rows = 0, (price + asked_value) / nullif(offered_value, 0), NULL) AS price_ratio
FROM lines
GROUP BY contract_id, price
