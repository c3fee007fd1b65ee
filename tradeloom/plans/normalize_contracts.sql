WITH {{_delivery}}
SELECT * EXCLUDE (arrival) FROM contract_records
