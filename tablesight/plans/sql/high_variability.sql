-- Numeric columns whose sample std exceeds their (non-zero) mean.
WITH num AS (
  SELECT dataset_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
), s AS (
  SELECT dataset_id, column_name, avg(v) AS mean, stddev_samp(v) AS std FROM num GROUP BY dataset_id, column_name
)
SELECT dataset_id, column_name, mean, std, std / mean AS cv FROM s WHERE mean <> 0 AND std / mean > 1
