-- Responses, their records, scans and names, as common table expressions.
distinct_responses AS (
    SELECT DISTINCT 'transactions' AS feed, * FROM transaction_pages
    UNION ALL BY NAME SELECT DISTINCT 'contracts' AS feed, * FROM contract_pages
    UNION ALL BY NAME SELECT DISTINCT 'items' AS feed, * FROM item_responses
    UNION ALL BY NAME SELECT DISTINCT 'names' AS feed, feed AS lookup_feed, * EXCLUDE (feed) FROM name_responses
),
documents AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body ELSE 'null' END AS document
    FROM distinct_responses
),
responses AS MATERIALIZED (
    SELECT *, CASE
        WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
        THEN json_array_length(document)::INT END AS records
    FROM documents
),
answers AS (
    SELECT * FROM responses
    WHERE feed <> 'names' AND status IS DISTINCT FROM 420
    QUALIFY row_number() OVER (PARTITION BY feed, cycle, account_ord, page_no, contract_id ORDER BY response_id) = 1
),
raw_records AS MATERIALIZED (
    SELECT feed, lookup_feed, response_id, cycle, account_ord, page_no, contract_id AS asked_contract_id,
        unnest(range(records))::INT AS pos, unnest(json_extract(document, '$[*]')) AS j
    FROM responses WHERE records > 0
),
rules AS (
    SELECT feed, generate_subscripts(fields, 1) AS place, generate_subscripts(fields, 1) <= required AS is_required,
        split_part(unnest(fields), ' ', 1) AS field, split_part(unnest(fields), ' ', 2) AS kind
    FROM (VALUES
        ('transactions', 8, ['type_id bigint', 'transaction_id bigint', 'date date', 'unit_price double',
            'quantity int', 'client_id bigint', 'location_id bigint', 'is_buy boolean']),
        ('contracts', 4, ['contract_id bigint', 'issuer_id bigint', 'issuer_corporation_id bigint',
            'date_issued date', 'assignee_id bigint', 'acceptor_id bigint', 'start_location_id bigint',
            'end_location_id bigint', 'type short', 'status short', 'title long', 'for_corporation boolean',
            'availability short', 'date_expired date', 'date_accepted date', 'date_completed date',
            'days_to_complete int', 'price double', 'reward double', 'collateral double', 'buyout double',
            'volume double']),
        ('items', 2, ['type_id bigint', 'record_id bigint', 'quantity int', 'raw_quantity int',
            'is_included boolean', 'is_singleton boolean']),
        ('names', 0, ['id bigint'])
    ) AS listed (feed, required, fields)
),
field_values AS MATERIALIZED (
    SELECT *, text IS NULL OR CASE kind
        WHEN 'bigint' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'int' THEN regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
        WHEN 'boolean' THEN text IN ('true', 'false')
        WHEN 'short' THEN length(text) <= 50
        WHEN 'long' THEN length(text) <= 255
        ELSE true END AS fits,
        CASE WHEN kind = 'date' AND text NOT LIKE '0000%'
            AND regexp_full_match(upper(text), '\d{4}-\d\d?-\d\d?T([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\dZ')
            THEN try_strptime(upper(text), '%Y-%m-%dT%H:%M:%SZ') END AS clock,
        field IN ('transaction_id', 'contract_id', 'record_id') AS is_own_id
    FROM (
        SELECT response_id, pos, rules.*, list_contains(json_keys(j), field) AS is_present, j ->> field AS text
        FROM raw_records JOIN rules USING (feed)
    )
),
records AS MATERIALIZED (
    SELECT *, fault IS NULL AS is_valid, (cycle, account_ord, page_no, pos) AS arrival
    FROM raw_records JOIN (
        SELECT feed, response_id, pos,
            min(CASE
                WHEN is_required AND NOT is_present THEN {rank: 1, place: place, reason: 'missing', field: field}
                WHEN text IS NULL AND (is_own_id OR field IN ('date', 'date_issued'))
                    THEN {rank: 2, place: place, reason: 'null', field: field}
                WHEN NOT fits THEN {rank: 3, place: place, reason: 'misfit', field: field} END) AS fault,
            max(try_cast(text AS BIGINT)) FILTER (is_own_id AND fits) AS record_key,
            max(try_cast(text AS BIGINT)) FILTER (field IN ('type_id', 'id') AND fits) AS type_id,
            max(clock) FILTER (field IN ('date', 'date_issued')) AS date,
            max(clock) FILTER (field = 'date_expired') AS date_expired,
            max(clock) FILTER (field = 'date_accepted') AS date_accepted,
            max(clock) FILTER (field = 'date_completed') AS date_completed
        FROM field_values GROUP BY ALL
    ) USING (feed, response_id, pos)
),
smallest_ids AS (SELECT feed, response_id, min(record_key) AS min_id FROM records GROUP BY ALL),
polls AS (SELECT DISTINCT cycle, account_ord, character_id FROM transaction_pages JOIN accounts USING (account_ord)),
page_numbers AS (
    SELECT cycle, account_ord, unnest(generate_series(1, count(*) + 1))::INT AS page_no
    FROM responses WHERE responses.page_no IS NOT NULL GROUP BY cycle, account_ord
),
scan_pages AS MATERIALIZED (
    SELECT feed, cycle, account_ord, character_id, page_no, response_id, received_at, records, CASE
        WHEN records IS NULL THEN 'failed'
        WHEN feed = 'contracts' THEN CASE WHEN records = 0 OR page_no >= coalesce(total_pages, 1) THEN 'complete' END
        WHEN records < 2500 THEN 'complete'
        WHEN min_id IS NULL OR min_id >= lag(min_id) OVER (PARTITION BY feed, cycle, account_ord ORDER BY page_no)
            THEN 'stalled' END AS verdict
    FROM (SELECT *, unnest(['transactions', 'contracts']) AS feed FROM polls)
    JOIN page_numbers USING (cycle, account_ord)
    LEFT JOIN answers USING (feed, cycle, account_ord, page_no)
    LEFT JOIN smallest_ids USING (feed, response_id)
),
scans AS MATERIALIZED (
    SELECT *, bool_and(verdict = 'complete') OVER (PARTITION BY cycle, account_ord ORDER BY feed DESC) AS delivers
    FROM (
        SELECT feed, cycle, account_ord, character_id, arg_min(verdict, page_no) AS verdict, min(page_no) AS last_page
        FROM scan_pages WHERE verdict IS NOT NULL GROUP BY ALL
    )
),
delivered_pages AS (
    SELECT p.* FROM scan_pages p JOIN scans USING (feed, cycle, account_ord) WHERE delivers AND page_no <= last_page
),
delivered AS MATERIALIZED (SELECT r.*, character_id FROM records r JOIN delivered_pages USING (feed, response_id)),
transaction_records AS (
    SELECT arrival, cycle, account_ord, page_no, pos, record_key AS transaction_id, character_id, date, type_id,
        try_cast(j ->> 'unit_price' AS DOUBLE) AS unit_price,
        try_cast(j ->> 'quantity' AS INT) AS quantity,
        try_cast(j ->> 'client_id' AS BIGINT) AS client_id,
        try_cast(j ->> 'location_id' AS BIGINT) AS location_id,
        (j ->> 'is_buy') = 'true' AS is_buy_order
    FROM delivered WHERE feed = 'transactions' AND is_valid
),
contract_records AS (
    SELECT arrival, cycle, account_ord, page_no, pos, record_key AS contract_id, character_id,
        try_cast(j ->> 'issuer_id' AS BIGINT) AS issuer_id,
        try_cast(j ->> 'issuer_corporation_id' AS BIGINT) AS issuer_corporation_id,
        try_cast(j ->> 'assignee_id' AS BIGINT) AS assignee_id,
        try_cast(j ->> 'acceptor_id' AS BIGINT) AS acceptor_id,
        try_cast(j ->> 'start_location_id' AS BIGINT) AS start_location_id,
        try_cast(j ->> 'end_location_id' AS BIGINT) AS end_location_id,
        j ->> 'type' AS type,
        j ->> 'status' AS status,
        if(json_exists(j, 'title'), j ->> 'title', '') AS title,
        if(json_exists(j, 'for_corporation'), (j ->> 'for_corporation') = 'true', false) AS for_corporation,
        j ->> 'availability' AS availability,
        date AS date_issued, date_expired, date_accepted, date_completed,
        try_cast(j ->> 'days_to_complete' AS INT) AS days_to_complete,
        if(json_exists(j, 'price'), try_cast(j ->> 'price' AS DOUBLE), 0) AS price,
        if(json_exists(j, 'reward'), try_cast(j ->> 'reward' AS DOUBLE), 0) AS reward,
        if(json_exists(j, 'collateral'), try_cast(j ->> 'collateral' AS DOUBLE), 0) AS collateral,
        if(json_exists(j, 'buyout'), try_cast(j ->> 'buyout' AS DOUBLE), 0) AS buyout,
        if(json_exists(j, 'volume'), try_cast(j ->> 'volume' AS DOUBLE), 0) AS volume
    FROM delivered WHERE feed = 'contracts' AND is_valid
),
item_records AS (
    SELECT response_id, cycle, account_ord, asked_contract_id AS contract_id, pos, record_key AS record_id, type_id,
        if(json_exists(j, 'quantity'), try_cast(j ->> 'quantity' AS INT), 1) AS quantity,
        try_cast(j ->> 'raw_quantity' AS INT) AS raw_quantity,
        if(json_exists(j, 'is_included'), (j ->> 'is_included') = 'true', true) AS is_included,
        if(json_exists(j, 'is_singleton'), (j ->> 'is_singleton') = 'true', false) AS is_singleton
    FROM records WHERE feed = 'items' AND is_valid
),
listings AS MATERIALIZED (
    SELECT arrival, cycle, account_ord, character_id, record_key AS contract_id, is_valid, j ->> 'type' AS type,
        record_key IN (SELECT contract_id FROM stored_contracts)
            OR EXISTS (FROM contract_records c WHERE c.contract_id = d.record_key AND c.cycle < d.cycle) AS known
    FROM delivered d WHERE feed = 'contracts' AND record_key IS NOT NULL
),
new_contracts AS (
    SELECT l.*, a.response_id
    FROM listings l LEFT JOIN (FROM answers WHERE feed = 'items') a USING (cycle, account_ord, contract_id)
    WHERE NOT known AND type IN ('item_exchange', 'auction')
    QUALIFY row_number() OVER (PARTITION BY cycle, contract_id ORDER BY arrival) = 1
),
name_entries AS (
    SELECT lookup_feed, cycle, account_ord, response_id, pos, type_id, j ->> 'name' AS name
    FROM records WHERE feed = 'names' AND (j ->> 'category') = 'inventory_type'
    QUALIFY bool_and(json_exists(j, 'id') AND json_exists(j, 'name')) OVER (PARTITION BY response_id ORDER BY pos)
        AND type_id IS NOT NULL
),
poll_names AS (
    SELECT lookup_feed, cycle, account_ord, type_id, name, true AS is_named FROM name_entries
    QUALIFY row_number() OVER (
        PARTITION BY lookup_feed, cycle, account_ord, type_id ORDER BY response_id DESC, pos DESC
    ) = 1
)
