SELECT dataset_name, column_name,
       coalesce(business_domain, 'unknown') || '.' || dataset_name || '.' || column_name || '@cluster'
           AS qualified_name,
       c.description, data_type, missing_allowed IS NOT FALSE AS is_nullable,
       coalesce(business_owner, 'unknown') AS steward, coalesce(privacy_level, 'internal') AS classification,
       CASE column_name WHEN 'customer_age_years' THEN 'age'
                        WHEN 'customer_location_zip_code' THEN 'PostalCode'
                        WHEN 'annual_income_usd' THEN 'MonetaryAmount' END AS vocabulary_term
FROM column_catalog c
LEFT JOIN dataset_catalog USING (dataset_name)
