-- First and last value in time order (ts, row_id) of each numeric column, and the direction.
WITH c AS (
  SELECT dataset_id,
         count_if(order_date IS NOT NULL AND NOT (
           (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL) OR
           (regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))) AS bad_order_date
  FROM upload_rows GROUP BY dataset_id
), t AS (
  SELECT u.*, CASE WHEN bad_order_date = 0 THEN CAST(coalesce(
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) AS TIMESTAMP)
         ELSE load_time END AS ts
  FROM upload_rows u JOIN c USING (dataset_id)
)
, num AS (
  SELECT dataset_id, ts, row_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT dataset_id, ts, row_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM t WHERE ts IS NOT NULL)
), fl AS (
  SELECT dataset_id, column_name, arg_min_null(v, (ts, row_id)) AS first_value, arg_max_null(v, (ts, row_id)) AS last_value
  FROM num GROUP BY dataset_id, column_name
)
SELECT dataset_id, column_name, first_value, last_value,
       CASE WHEN last_value > first_value THEN 'upward' ELSE 'downward' END AS direction FROM fl
