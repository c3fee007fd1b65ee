WITH {{_delivery}},
fields AS (SELECT DISTINCT feed, unnest(json_keys(j)) AS field FROM raw_records)
SELECT feed, cycle, field, count(*) AS records,
    count(*) FILTER (NOT list_contains(json_keys(j), field)) AS absent_count,
    count(*) FILTER (list_contains(json_keys(j), field) AND (j ->> field) IS NULL) AS null_count,
    count(j ->> field) AS set_count
FROM raw_records JOIN fields USING (feed)
GROUP BY ALL
