-- Weeks whose total lies beyond the box-plot fences of the twelve weeks before.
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
), s AS (
  SELECT dataset_id, week, measure, coalesce(sum(v) FILTER (NOT isnan(v)), 0) AS total
  FROM (SELECT dataset_id, CAST(date_trunc('week', ts) AS DATE) AS week, unnest(['units', 'revenue', 'cost']) AS measure,
               unnest([units::DOUBLE, revenue, cost]) AS v FROM t WHERE ts IS NOT NULL) GROUP BY ALL
), w AS (
  SELECT dataset_id, measure, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM s GROUP BY dataset_id, measure
), d AS (
  SELECT w.dataset_id, w.measure, w.week, coalesce(s.total, 0) AS total
  FROM w LEFT JOIN s ON s.dataset_id = w.dataset_id AND s.measure = w.measure AND s.week = w.week
), f AS (
  SELECT a.dataset_id, a.week, a.measure, a.total, quantile_cont(b.total, 0.25) AS q1, quantile_cont(b.total, 0.75) AS q3
  FROM d a JOIN d b ON b.dataset_id = a.dataset_id AND b.measure = a.measure AND b.week < a.week AND b.week >= a.week - INTERVAL 84 DAY
  GROUP BY a.dataset_id, a.week, a.measure, a.total HAVING count(*) = 12
)
SELECT dataset_id, week, measure, CASE WHEN total > q3 + 1.5 * (q3 - q1) THEN 'spike' ELSE 'drop' END AS kind, total,
       q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM f WHERE total > q3 + 1.5 * (q3 - q1) OR total < q1 - 1.5 * (q3 - q1)
