{{_delivery}},
-- The three keyed tables after all cycles.
named_transactions AS (
    SELECT arrival, cycle, transaction_id, character_id, date, type_id, {{_type_name}} AS type_name,
        unit_price, quantity, client_id, location_id, is_buy_order
    FROM transaction_records
    LEFT JOIN (FROM poll_names WHERE lookup_feed = 'transactions') USING (cycle, account_ord, type_id)
),
last_transactions AS (
    SELECT * EXCLUDE (arrival, cycle) FROM named_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1
),
synced_transactions AS (
    FROM last_transactions UNION ALL FROM stored_transactions ANTI JOIN last_transactions USING (transaction_id)
),
first_contracts AS (
    SELECT * EXCLUDE (arrival, cycle, account_ord, page_no, pos) FROM contract_records
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY arrival) = 1
),
last_contracts AS (
    FROM contract_records QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY arrival DESC) = 1
),
kept_contracts AS (FROM stored_contracts UNION ALL FROM first_contracts ANTI JOIN stored_contracts USING (contract_id)),
synced_contracts AS (
    SELECT k.* REPLACE (
        l.status AS status, l.acceptor_id AS acceptor_id,
        l.date_accepted AS date_accepted, l.date_completed AS date_completed
    )
    FROM kept_contracts k JOIN last_contracts l USING (contract_id)
    UNION ALL FROM kept_contracts ANTI JOIN last_contracts USING (contract_id)
),
first_items AS (
    SELECT record_id, contract_id, type_id, {{_type_name}} AS type_name,
        quantity, raw_quantity, is_included, is_singleton
    FROM new_contracts JOIN item_records USING (response_id, cycle, account_ord, contract_id)
    LEFT JOIN (FROM poll_names WHERE lookup_feed = 'items') USING (cycle, account_ord, type_id)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival, pos) = 1
),
synced_items AS (FROM stored_items UNION ALL FROM first_items ANTI JOIN stored_items USING (record_id)),
transaction_versions AS (
    SELECT *, lag(version) OVER (PARTITION BY transaction_id ORDER BY cycle NULLS FIRST) AS previous
    FROM (
        SELECT *, struct_pack(*COLUMNS(* EXCLUDE (cycle, transaction_id))) AS version
        FROM (
            SELECT NULL::INT AS cycle, * FROM stored_transactions
            UNION ALL
            SELECT * EXCLUDE (arrival) FROM named_transactions
            QUALIFY row_number() OVER (PARTITION BY cycle, transaction_id ORDER BY arrival DESC) = 1
        )
    )
    QUALIFY version IS DISTINCT FROM previous
),
contract_versions AS (
    SELECT *, lag(state) OVER (PARTITION BY contract_id ORDER BY cycle NULLS FIRST) AS previous
    FROM (
        SELECT NULL::INT AS cycle, contract_id, struct_pack(status, acceptor_id, date_accepted, date_completed) AS state
        FROM stored_contracts
        UNION ALL
        SELECT cycle, contract_id, arg_max(struct_pack(status, acceptor_id, date_accepted, date_completed), arrival)
        FROM contract_records GROUP BY ALL
    )
    QUALIFY state IS DISTINCT FROM previous
)
