WITH {{_delivery}},
poll_times AS (SELECT cycle, account_ord, received_at FROM delivered_pages WHERE feed = 'transactions' AND page_no = 1),
first_seen AS (
    FROM transaction_records ANTI JOIN stored_transactions USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival) = 1
)
SELECT transaction_id, f.cycle, f.account_ord, date, count(*)::INT AS missed_polls,
    floor((epoch_us(own.received_at) - epoch_us(date)) / 1000000)::BIGINT AS lag_seconds
FROM first_seen f JOIN poll_times own USING (cycle, account_ord)
JOIN poll_times missed ON missed.account_ord = f.account_ord AND missed.cycle < f.cycle AND missed.received_at > date
GROUP BY ALL
