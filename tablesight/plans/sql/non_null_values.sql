-- Every present numeric value in long form.
SELECT row_id, dataset_id, column_name, v AS value
FROM (SELECT row_id, dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
             unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
WHERE v IS NOT NULL AND NOT isnan(v)
