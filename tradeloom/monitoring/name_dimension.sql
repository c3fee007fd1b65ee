WITH {{_delivery}}
SELECT type_id, last(name ORDER BY cycle, account_ord, response_id, pos) AS type_name, count(*) AS entries,
    count(DISTINCT name) AS distinct_names, min(cycle) AS first_cycle, max(cycle) AS last_cycle
FROM name_entries
GROUP BY ALL
