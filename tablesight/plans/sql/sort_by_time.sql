-- Rows of every dataset ordered by the parsed time column, missing times last, then row id.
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
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY ts NULLS LAST, row_id) AS position, row_id, ts FROM t
