WITH parts AS (
    SELECT DISTINCT line_id, file_name,
           [nullif(nullif(trim(part, ' ' || chr(9) || chr(13)), ''), '?') FOR part IN string_split(line_text, ',')] AS f
    FROM census_lines
), judged AS (
    SELECT line_id, file_name,
           CASE WHEN f[1] = 'c_feature_0' THEN 'header'
                WHEN f IS NULL OR len(f) <> 15 THEN 'bad_shape'
                WHEN len([n FOR n IN f[9:] IF NOT regexp_full_match(n, '-?[0-9]{1,9}')]) > 0 THEN 'bad_number'
                WHEN try_cast(f[9] AS INT) NOT BETWEEN 16 AND 100 THEN 'bad_age'
                WHEN try_cast(f[11] AS INT) NOT BETWEEN 1 AND 21 THEN 'bad_education'
                WHEN f[15] IS NULL OR try_cast(f[15] AS INT) NOT IN (0, 1) THEN 'bad_target'
                ELSE 'ok' END AS status,
           if(status = 'ok', f, NULL) AS kept
    FROM parts
)
SELECT line_id, file_name, status,
       kept[1] AS c_feature_0, kept[2] AS c_feature_1, kept[3] AS c_feature_2, kept[4] AS c_feature_3,
       kept[5] AS c_feature_4, kept[6] AS c_feature_5, kept[7] AS c_feature_6, kept[8] AS c_feature_7,
       kept[9]::INT AS n_feature_0, kept[10]::INT AS n_feature_1, kept[11]::INT AS n_feature_2,
       kept[12]::INT AS n_feature_3, kept[13]::INT AS n_feature_4, kept[14]::INT AS n_feature_5,
       kept[15]::INT AS target_col
FROM judged
