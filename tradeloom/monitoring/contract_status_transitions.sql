WITH {{_status_changes}}
SELECT old_status AS from_status, new_status AS to_status, count(*) AS transitions,
    count(DISTINCT contract_id) AS contracts,
    new_status = 'outstanding' OR new_status = 'in_progress' AND old_status <> 'outstanding' AS backwards
FROM status_changes
GROUP BY ALL
