-- Signed coefficient of variation and its class per dataset and numeric column.
WITH num AS (
  SELECT dataset_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
), s AS (
  SELECT dataset_id, column_name, CASE WHEN avg(v) <> 0 THEN stddev_samp(v) / avg(v) END AS cv
  FROM num GROUP BY dataset_id, column_name
)
SELECT dataset_id, column_name, cv,
       CASE WHEN cv > 1 THEN 'high' WHEN cv < 0.1 THEN 'low' ELSE 'none' END AS variability
FROM s
