-- Pairwise-complete Pearson correlation of every pair of numeric columns per dataset.
WITH p AS (
  SELECT dataset_id, a.name AS column_a, a.o AS oa, b.name AS column_b, b.o AS ob,
         list_position(['units','unit_price','discount','revenue','cost','rating'], a.name) AS ia,
         list_position(['units','unit_price','discount','revenue','cost','rating'], b.name) AS ib
  FROM (SELECT DISTINCT dataset_id FROM upload_rows)
  CROSS JOIN (SELECT unnest(['units','unit_price','discount','revenue','cost','rating']) AS name, unnest([5,6,7,8,9,10]) AS o) a
  CROSS JOIN (SELECT unnest(['units','unit_price','discount','revenue','cost','rating']) AS name, unnest([5,6,7,8,9,10]) AS o) b
  WHERE a.o < b.o
), r0 AS (
  SELECT dataset_id, row_id, [units::DOUBLE, CASE WHEN NOT isnan(unit_price) THEN unit_price END,
          CASE WHEN NOT isnan(discount) THEN discount END, CASE WHEN NOT isnan(revenue) THEN revenue END,
          CASE WHEN NOT isnan(cost) THEN cost END, rating::DOUBLE] AS vals
  FROM upload_rows
), c AS (
  SELECT p.dataset_id, column_a, oa, column_b, ob, regr_count(vals[ib], vals[ia]) AS n_both,
         regr_sxx(vals[ib], vals[ia]) AS sxx, regr_syy(vals[ib], vals[ia]) AS syy, regr_sxy(vals[ib], vals[ia]) AS sxy
  FROM p JOIN r0 USING (dataset_id) GROUP BY ALL
), corr AS (
  SELECT dataset_id, column_a, oa, column_b, ob, n_both,
         CASE WHEN n_both >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM c
)
SELECT dataset_id, column_a, column_b, n_both::BIGINT AS n_both, r FROM corr
