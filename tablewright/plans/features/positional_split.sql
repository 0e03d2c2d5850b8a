SELECT person_id, row_index,
       if(row_index < n * 8 // 10, 'train', 'val') AS split_80_20,
       CASE WHEN row_index < n * 7 // 10 THEN 'train'
            WHEN row_index < n * 7 // 10 + n * 15 // 100 THEN 'val'
            ELSE 'test' END AS split_70_15_15,
       CASE WHEN row_index < n * 8 // 10 THEN 'train'
            WHEN row_index < n * 8 // 10 + n // 10 THEN 'val'
            ELSE 'test' END AS split_80_10_10
FROM (SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS row_index, count(*) OVER () AS n
      FROM census_people)
