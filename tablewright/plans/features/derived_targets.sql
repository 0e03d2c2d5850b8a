SELECT person_id,
       if(n_feature_0 >= 50, 1, 0) AS is_senior,
       if(target_col = 1, 1, 0) AS high_earner,
       if(n_feature_2 >= 13, 1, 0) AS highly_educated,
       (capital - min(capital) OVER ()) / (max(capital) OVER () - min(capital) OVER () + 1e-8) AS capital_score,
       CASE WHEN c_feature_1 IN ('1st-4th', '5th-6th', '7th-8th') THEN 'Manual'
            WHEN c_feature_1 IN ('Preschool', '9th', '10th', '11th', '12th', 'HS-grad') THEN 'Service'
            WHEN c_feature_1 = 'Some-college' THEN 'Administrative'
            WHEN c_feature_1 IN ('Assoc-voc', 'Assoc-acdm') THEN 'Technical'
            WHEN c_feature_1 IN ('Bachelors', 'Prof-school') THEN 'Professional'
            WHEN c_feature_1 = 'Masters' THEN 'Management'
            WHEN c_feature_1 = 'Doctorate' THEN 'Research'
            ELSE 'Other' END AS work_sector,
       CASE WHEN n_feature_0 <= 0 THEN NULL
            WHEN n_feature_0 <= 25 THEN 'Young'
            WHEN n_feature_0 <= 35 THEN 'Adult'
            WHEN n_feature_0 <= 50 THEN 'Middle'
            WHEN n_feature_0 <= 65 THEN 'Senior'
            WHEN n_feature_0 <= 100 THEN 'Elderly' END AS age_group,
       CASE WHEN c_feature_1 IN ('Some-college', 'Assoc-voc', 'Assoc-acdm') THEN 'Intermediate'
            WHEN c_feature_1 = 'Bachelors' THEN 'Advanced'
            WHEN c_feature_1 IN ('Masters', 'Prof-school', 'Doctorate') THEN 'Expert'
            ELSE 'Basic' END AS education_tier
FROM (SELECT *, n_feature_3::DOUBLE + n_feature_4 AS capital FROM census_people)
