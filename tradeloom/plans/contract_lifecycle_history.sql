WITH {{_synced}}
SELECT contract_id, row_number() OVER in_order::INT AS version, state.*,
    cycle AS from_cycle, lead(cycle) OVER in_order AS to_cycle,
    state.status IS NULL AND previous.status IS NOT NULL
        OR state.acceptor_id IS NULL AND previous.acceptor_id IS NOT NULL
        OR state.date_accepted IS NULL AND previous.date_accepted IS NOT NULL
        OR state.date_completed IS NULL AND previous.date_completed IS NOT NULL AS erased
FROM contract_versions
WINDOW in_order AS (PARTITION BY contract_id ORDER BY cycle NULLS FIRST)
