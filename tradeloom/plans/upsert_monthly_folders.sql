WITH {{_synced}},
old_rows AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS trade_month, transaction_id, t AS old_row
    FROM stored_transactions t
),
new_rows AS (
    SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS trade_month, transaction_id, t AS new_row
    FROM synced_transactions t
)
SELECT trade_month, count(old_row) AS rows_before, count(new_row) AS rows_after,
    count(*) FILTER (old_row IS NULL) AS added,
    count(*) FILTER (new_row IS NULL) AS removed,
    count(*) FILTER (old_row IS NOT NULL AND new_row IS NOT NULL AND old_row IS DISTINCT FROM new_row) AS changed,
    added + removed + changed > 0 AS rewritten
FROM old_rows FULL JOIN new_rows USING (trade_month, transaction_id)
GROUP BY trade_month
