WITH {{_delivery}},
{{_directory}}
SELECT type_id, ((row_number() OVER (ORDER BY type_id) - 1) // 1000 + 1)::INT AS request_no,
    is_named IS NOT NULL AS resolved, {{_type_name}} AS type_name
FROM (SELECT DISTINCT type_id FROM records WHERE feed IN ('transactions', 'items') AND type_id IS NOT NULL)
LEFT JOIN directory USING (type_id)
