{{_synced}},
figures(table_name, character_id, state, key, quantity, date) AS (
    SELECT 'market_transactions', character_id, is_buy_order::VARCHAR, transaction_id, quantity, date
    FROM synced_transactions
    UNION ALL
    SELECT 'contracts', character_id, status, contract_id, NULL, date_completed FROM synced_contracts
    UNION ALL
    SELECT 'contract_items', character_id, is_included::VARCHAR, record_id, quantity, NULL
    FROM synced_items LEFT JOIN synced_contracts USING (contract_id)
),
totals AS (
    SELECT table_name, character_id, state, count(*) AS row_count, bit_xor(key) AS key_checksum,
        sum(quantity)::BIGINT AS units, max(date) AS latest
    FROM figures GROUP BY ALL
)
