WITH {{_status_changes}}
SELECT contract_id, row_number() OVER (PARTITION BY contract_id ORDER BY arrival)::INT AS alert_no,
    cycle, account_ord, old_status, new_status
FROM status_changes
