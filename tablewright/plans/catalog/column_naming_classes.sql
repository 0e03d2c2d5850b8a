SELECT dataset_name, column_name,
       if(prefix IN ('amount', 'count', 'rate', 'flag', 'score', 'category', 'date', 'duration'), prefix, 'none')
           AS type_class,
       if(prefix IN ('customer', 'product', 'transaction', 'risk'), prefix, 'none') AS domain_class,
       type_class <> domain_class AS follows_convention
FROM (SELECT *, if(contains(column_name, '_'), split_part(column_name, '_', 1), '') AS prefix FROM column_catalog)
