-- Each month's change of every measure, by the values of every dimension.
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
), split AS (
  SELECT dataset_id, CAST(date_trunc('month', ts) AS DATE) AS month, units::DOUBLE AS units, revenue, cost,
         unnest(['region', 'product', 'channel']) AS dimension,
         unnest([lower(trim(region)), lower(trim(product)), lower(trim(channel))]) AS value
  FROM t WHERE ts IS NOT NULL
), s AS (
  SELECT dataset_id, month, dimension, value, measure, coalesce(sum(v) FILTER (NOT isnan(v)), 0) AS total
  FROM (SELECT dataset_id, month, dimension, value, unnest(['units', 'revenue', 'cost']) AS measure,
               unnest([units, revenue, cost]) AS v FROM split) GROUP BY ALL
), k AS (SELECT DISTINCT dataset_id, month FROM s), both_months AS (
  SELECT k.dataset_id, k.month FROM k JOIN k b ON b.dataset_id = k.dataset_id AND b.month + INTERVAL 1 MONTH = k.month
), u AS (
  SELECT dataset_id, month, measure, dimension, value, 0 AS previous, total AS current FROM s
  UNION ALL
  SELECT dataset_id, CAST(month + INTERVAL 1 MONTH AS DATE), measure, dimension, value, total, 0 FROM s
)
SELECT dataset_id, month, measure, dimension, value, CAST(sum(previous) AS DOUBLE) AS previous,
       CAST(sum(current) AS DOUBLE) AS current, CAST(sum(current) - sum(previous) AS DOUBLE) AS change
FROM u SEMI JOIN both_months USING (dataset_id, month) GROUP BY dataset_id, month, measure, dimension, value
