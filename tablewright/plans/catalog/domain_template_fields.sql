SELECT dataset_name, column_name, field_name, business_domain, default_json
FROM column_catalog
JOIN dataset_catalog USING (dataset_name)
JOIN (VALUES
    ('financial', 'regulatory_classification', '""'), ('financial', 'audit_trail_required', 'false'),
    ('financial', 'stress_test_variable', 'false'), ('financial', 'risk_weight', '0.0'),
    ('healthcare', 'hipaa_category', '""'), ('healthcare', 'clinical_significance', '""'),
    ('healthcare', 'measurement_method', '""'), ('healthcare', 'normal_range', 'null'),
    ('healthcare', 'icd_code', 'null'),
    ('retail', 'seasonality_pattern', '""'), ('retail', 'customer_segment_relevance', '[]'),
    ('retail', 'personalization_use', 'false'), ('retail', 'inventory_impact', 'false')
) templates(business_domain, field_name, default_json) USING (business_domain)
