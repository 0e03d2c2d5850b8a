WITH typed AS (
    SELECT cust_id, trim(f1, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text FROM legacy_customers
)
SELECT cust_id, try_cast(text AS DOUBLE) AS age, (age >= 50)::INT AS is_senior
FROM typed
WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(age)
