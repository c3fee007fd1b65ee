-- The item types in the name directory.
directory AS (SELECT entry_id AS type_id, name, true AS is_named FROM name_directory WHERE category = 'inventory_type')
