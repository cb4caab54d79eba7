-- Points of both orientations of every strongly correlated numeric pair (|r| > 0.7).
WITH r0 AS (
  SELECT dataset_id, row_id, ['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating'] AS names,
         [units::DOUBLE, CASE WHEN NOT isnan(unit_price) THEN unit_price END,
          CASE WHEN NOT isnan(discount) THEN discount END, CASE WHEN NOT isnan(revenue) THEN revenue END,
          CASE WHEN NOT isnan(cost) THEN cost END, rating::DOUBLE] AS vals
  FROM upload_rows
), p AS (
  SELECT DISTINCT r0.dataset_id, ia, ib FROM r0, range(1, 7) a(ia), range(1, 7) b(ib) WHERE ia < ib
), c AS (
  SELECT p.dataset_id, ia, ib, regr_count(vals[ib], vals[ia]) AS n, regr_sxx(vals[ib], vals[ia]) AS sxx,
         regr_syy(vals[ib], vals[ia]) AS syy, regr_sxy(vals[ib], vals[ia]) AS sxy
  FROM p JOIN r0 USING (dataset_id) GROUP BY ALL
), s AS (
  SELECT dataset_id, ia, ib, greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) AS r
  FROM c WHERE n >= 2 AND sxx > 0 AND syy > 0 AND abs(sxy / sqrt(sxx * syy)) > 0.7
)
SELECT dataset_id, names[ia] AS x_column, names[ib] AS y_column, row_id, vals[ia] AS x, vals[ib] AS y, r
FROM s JOIN r0 USING (dataset_id) WHERE vals[ia] IS NOT NULL AND vals[ib] IS NOT NULL
UNION ALL
SELECT dataset_id, names[ib], names[ia], row_id, vals[ib], vals[ia], r
FROM s JOIN r0 USING (dataset_id) WHERE vals[ia] IS NOT NULL AND vals[ib] IS NOT NULL
