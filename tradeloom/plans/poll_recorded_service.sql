WITH {{_delivery}},
asked AS (
    SELECT feed, cycle, account_ord, p.character_id, page_no, response_id AS answer_id
    FROM scan_pages p JOIN scans USING (feed, cycle, account_ord)
    WHERE page_no <= last_page AND (feed = 'transactions' OR EXISTS (
        FROM scans t
        WHERE t.feed = 'transactions' AND t.delivers AND t.cycle = p.cycle AND t.account_ord = p.account_ord
    ))
)
SELECT feed, response_id, cycle, account_ord, character_id, page_no,
    row_number() OVER (PARTITION BY feed, cycle, account_ord, page_no ORDER BY response_id)::INT AS attempt,
    status, if(status = 420, coalesce(reset_seconds, 60), 0) AS wait_seconds
FROM asked JOIN responses USING (feed, cycle, account_ord, page_no)
WHERE answer_id IS NULL OR response_id <= answer_id
