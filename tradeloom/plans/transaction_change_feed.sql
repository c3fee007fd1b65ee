WITH {{_synced}}
SELECT cycle, if(previous IS NULL, 'insert', 'update') AS change_type,
    CASE WHEN previous IS NOT NULL THEN array_to_string(list_filter(
        json_keys(to_json(version)),
        lambda name: (to_json(version) ->> name) IS DISTINCT FROM (to_json(previous) ->> name)
    ), ',') END AS changed_columns,
    * EXCLUDE (cycle, version, previous)
FROM transaction_versions
WHERE cycle IS NOT NULL
