-- First date- or time-named column whose every non-NULL value parses as a time, per dataset.
WITH c AS (
  SELECT dataset_id,
         count_if(order_date IS NOT NULL AND NOT (
           (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) OR
           (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) AS bad_order_date
  FROM upload_rows GROUP BY dataset_id
)
SELECT dataset_id, CASE WHEN bad_order_date = 0 THEN 'order_date' ELSE 'load_time' END AS time_column,
       CAST(CASE WHEN bad_order_date = 0 THEN 1 ELSE 14 END AS INTEGER) AS ordinal
FROM c
