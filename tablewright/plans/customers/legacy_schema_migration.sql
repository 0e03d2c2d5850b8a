SELECT cust_id, f1 AS customer_age_years, dollars AS customer_income_annual_usd, f1, dollars AS var_2,
       ccy, fx, debt, opn_dt
FROM (SELECT *, round(var_2::DECIMAL(24, 2) * fx)::BIGINT AS dollars FROM legacy_customers)
