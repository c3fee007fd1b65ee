{{_delivery}},
-- Each valid record whose status differs from the contract's status before it.
status_changes AS (
    SELECT contract_id, arrival, cycle, account_ord, status AS new_status,
        lag(status) OVER (PARTITION BY contract_id ORDER BY arrival NULLS FIRST) AS old_status
    FROM (FROM contract_records UNION ALL BY NAME FROM stored_contracts)
    WHERE status IS NOT NULL
    QUALIFY old_status <> new_status
)
