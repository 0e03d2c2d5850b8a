SELECT person_id, split_name, column_name, cell, amount
FROM {{stored_cells}}
JOIN census_people ON person_id = row_key
WHERE table_name = 'census_people'
