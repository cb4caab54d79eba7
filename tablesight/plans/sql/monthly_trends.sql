-- Mean of every numeric column per calendar month, and its change from the month just before.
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
), m AS (
  SELECT dataset_id, column_name, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n, avg(v) AS mean
  FROM (SELECT dataset_id, ts, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM t)
  WHERE ts IS NOT NULL AND v IS NOT NULL AND NOT isnan(v) GROUP BY ALL
)
SELECT m.dataset_id, m.column_name, m.month, m.n, m.mean, m.mean - b.mean AS change
FROM m LEFT JOIN m b ON b.dataset_id = m.dataset_id AND b.column_name = m.column_name AND b.month + INTERVAL 1 MONTH = m.month
