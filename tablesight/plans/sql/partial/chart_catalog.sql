-- Which charts apply per dataset, in display order (all columns but the free-worded caption).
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
, num AS (
  SELECT dataset_id, column_name, ordinal, v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([5, 6, 7, 8, 9, 10]) AS ordinal,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
  WHERE v IS NOT NULL AND NOT isnan(v)
), mu AS (
  SELECT dataset_id, column_name, avg(v) AS a FROM num GROUP BY ALL
), g AS (
  SELECT n.dataset_id, n.column_name, n.ordinal,
         CASE WHEN min(v) = max(v) THEN NULL ELSE avg(power(v - a, 3)) / power(avg(power(v - a, 2)), 1.5) END AS g1
  FROM num n JOIN mu USING (dataset_id, column_name) GROUP BY ALL
), cells AS (
  SELECT dataset_id, column_name, ordinal, value
  FROM (SELECT dataset_id, unnest(['order_date', 'region', 'product', 'customer', 'promo', 'channel', 'notes']) AS column_name,
               unnest([1, 2, 3, 4, 11, 12, 13]) AS ordinal,
               unnest([order_date, region, product, customer, CAST(promo AS VARCHAR), channel, notes]) AS value FROM upload_rows)
  WHERE value IS NOT NULL
), f AS (
  SELECT dataset_id, column_name, ordinal, value, count(*) AS c FROM cells GROUP BY ALL
), lead AS (
  SELECT dataset_id, column_name, ordinal, max(c) AS leader, count(*) AS ndv FROM f GROUP BY ALL
), items AS (
  SELECT dataset_id, 1 AS grp, ordinal AS o1, 0 AS o2, 0 AS o3, 'histogram' AS kind, column_name AS x, NULL AS y, g1 AS statistic FROM g
  UNION ALL SELECT dataset_id, 1, ordinal, 1, 0, 'box', column_name, NULL, g1 FROM g WHERE abs(g1) > 1
  UNION ALL SELECT dataset_id, 2, ordinal, 0, 0, 'bar', column_name, NULL, CAST(leader AS DOUBLE) FROM lead WHERE ndv > 1 AND ndv < 50
  UNION ALL SELECT dataset_id, 3, oa, ob, 0, 'scatter', column_a, column_b, r FROM corr WHERE abs(r) > 0.7
  UNION ALL SELECT dataset_id, 3, oa, ob, 1, 'scatter', column_b, column_a, r FROM corr WHERE abs(r) > 0.7
  UNION ALL SELECT dataset_id, 4, ordinal, 0, 0, 'time_series', column_name, NULL, NULL FROM g
)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY grp, o1, o2, o3) AS INTEGER) AS position,
       kind, x, y, statistic
FROM items
