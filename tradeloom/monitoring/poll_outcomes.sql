WITH {{_delivery}},
measured AS (
    FROM scans LEFT JOIN (
        SELECT feed, cycle, account_ord, count(*) AS pages, sum(records)::BIGINT AS records
        FROM delivered_pages GROUP BY ALL
    ) USING (feed, cycle, account_ord)
)
SELECT cycle, account_ord, a.character_id,
    CASE
        WHEN t.verdict IS NULL THEN 'not_polled'
        WHEN NOT t.delivers THEN 'transactions_' || t.verdict
        WHEN NOT c.delivers THEN 'contracts_failed'
        ELSE 'ok'
    END AS outcome,
    CASE WHEN NOT t.delivers THEN t.last_page WHEN NOT c.delivers THEN c.last_page END AS failed_page,
    coalesce(t.pages, 0) AS transaction_page_count, coalesce(t.records, 0) AS transactions,
    coalesce(c.pages, 0) AS contract_page_count, coalesce(c.records, 0) AS contracts
FROM (SELECT *, unnest((SELECT list(DISTINCT cycle) FROM transaction_pages)) AS cycle FROM accounts) a
LEFT JOIN (FROM measured WHERE feed = 'transactions') t USING (cycle, account_ord)
LEFT JOIN (FROM measured WHERE feed = 'contracts') c USING (cycle, account_ord)
