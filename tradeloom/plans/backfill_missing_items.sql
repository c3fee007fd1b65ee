WITH {{_delivery}},
{{_directory}},
chosen AS (
    SELECT min(response_id) AS response_id
    FROM responses JOIN stored_contracts USING (contract_id) ANTI JOIN stored_items USING (contract_id)
    WHERE records > 0 AND type IN ('item_exchange', 'auction')
    GROUP BY contract_id
)
SELECT record_id, contract_id, type_id, {{_type_name}} AS type_name,
    quantity, raw_quantity, is_included, is_singleton
FROM item_records JOIN chosen USING (response_id) LEFT JOIN directory USING (type_id)
ANTI JOIN stored_items USING (record_id)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY response_id, pos) = 1
