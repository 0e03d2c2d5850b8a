SELECT cust_id, debt::DOUBLE / nullif(var_2::DOUBLE * fx::DOUBLE, 0) AS ratio_debt_to_income,
       'Debt per dollar of annual income' AS stored_description, 'numerical' AS stored_data_type
FROM legacy_customers
