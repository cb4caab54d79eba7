-- Numeric columns whose bias-corrected skewness G1 exceeds one in absolute value.
WITH num AS (
  SELECT dataset_id, column_name, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
), s AS (
  SELECT dataset_id, column_name, count(v) AS m, CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skew
  FROM num GROUP BY dataset_id, column_name
)
SELECT dataset_id, column_name, skew FROM s WHERE abs(skew) > 1
