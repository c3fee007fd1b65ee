if(is_named, name, 'Unknown (' || coalesce(type_id::VARCHAR, 'None') || ')')
