WITH {{_delivery}}
SELECT feed, response_id, status,
    CASE
        WHEN records IS NOT NULL THEN if(records > 0, 'data', 'empty')
        WHEN feed = 'names' THEN 'skip'
        WHEN status = 420 THEN 'retry'
        WHEN feed = 'items' AND status <> 200 THEN if(status = 404, 'empty', 'empty_with_warning')
        ELSE 'fail'
    END AS action,
    records, if(action = 'retry', coalesce(reset_seconds, 60), 0) AS wait_seconds
FROM responses
