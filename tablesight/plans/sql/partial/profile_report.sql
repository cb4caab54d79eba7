-- Profile observations per dataset in rule order (all columns but the free-worded message).
WITH d AS (
  SELECT dataset_id, count(*) AS n_rows,
    count(DISTINCT order_date) AS order_date, count(DISTINCT region) AS region, count(DISTINCT product) AS product,
    count(DISTINCT customer) AS customer, count(DISTINCT units) AS units,
    count(DISTINCT CASE WHEN NOT isnan(unit_price) THEN unit_price + 0.0 END) AS unit_price,
    count(DISTINCT CASE WHEN NOT isnan(discount) THEN discount + 0.0 END) AS discount,
    count(DISTINCT CASE WHEN NOT isnan(revenue) THEN revenue + 0.0 END) AS revenue,
    count(DISTINCT CASE WHEN NOT isnan(cost) THEN cost + 0.0 END) AS cost,
    count(DISTINCT rating) AS rating, count(DISTINCT promo) AS promo, count(DISTINCT channel) AS channel,
    count(DISTINCT notes) AS notes, count(DISTINCT load_time) AS load_time
  FROM upload_rows GROUP BY dataset_id
), u AS (
  SELECT dataset_id, n_rows, column_name, ndv,
         CAST(list_position(['order_date','region','product','customer','units','unit_price','discount','revenue',
                             'cost','rating','promo','channel','notes','load_time'], column_name) AS INTEGER) AS ordinal
  FROM (UNPIVOT d ON order_date, region, product, customer, units, unit_price, discount, revenue, cost, rating,
                     promo, channel, notes, load_time INTO NAME column_name VALUE ndv)
)
, p AS (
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
, m AS (
  SELECT dataset_id, count(*) AS n_rows,
    count(*) - count(order_date) AS order_date, count(*) - count(region) AS region,
    count(*) - count(product) AS product, count(*) - count(customer) AS customer,
    count(*) - count(units) AS units, count_if(unit_price IS NULL OR isnan(unit_price)) AS unit_price,
    count_if(discount IS NULL OR isnan(discount)) AS discount, count_if(revenue IS NULL OR isnan(revenue)) AS revenue,
    count_if(cost IS NULL OR isnan(cost)) AS cost, count(*) - count(rating) AS rating,
    count(*) - count(promo) AS promo, count(*) - count(channel) AS channel,
    count(*) - count(notes) AS notes, count(*) - count(load_time) AS load_time
  FROM upload_rows GROUP BY dataset_id
), mu AS (
  UNPIVOT m ON order_date, region, product, customer, units, unit_price, discount, revenue, cost, rating,
              promo, channel, notes, load_time INTO NAME column_name VALUE missing
)

, num AS (
  SELECT dataset_id, column_name, v
  FROM (SELECT dataset_id, unnest(['units', 'unit_price', 'discount', 'revenue', 'cost', 'rating']) AS column_name,
               unnest([units::DOUBLE, unit_price, discount, revenue, cost, rating::DOUBLE]) AS v FROM upload_rows)
  WHERE v IS NOT NULL AND NOT isnan(v)
), mom AS (
  SELECT dataset_id, column_name, count(v) AS m, avg(v) AS mean, stddev_samp(v) AS std,
         CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0.0 ELSE skewness(v) END AS skew
  FROM num GROUP BY ALL
)
, obs AS (
  SELECT dataset_id, 1 AS g, 0 AS o1, 0 AS o2, 'rows' AS rule, NULL AS column_name, NULL AS other_column, CAST(count(*) AS DOUBLE) AS value
  FROM upload_rows GROUP BY dataset_id
  UNION ALL SELECT DISTINCT dataset_id, 2, 0, 0, 'columns', NULL, NULL, 14.0 FROM upload_rows
  UNION ALL SELECT dataset_id, 3, list_position(['order_date','region','product','customer','units','unit_price','discount','revenue','cost','rating','promo','channel','notes','load_time'], column_name), 0, 'missing', column_name, NULL, CAST(missing AS DOUBLE) FROM mu WHERE missing > 0
  UNION ALL SELECT dataset_id, 3, 0, 0, 'no_missing', NULL, NULL, NULL FROM mu GROUP BY dataset_id HAVING sum(missing) = 0
  UNION ALL SELECT dataset_id, 4, ordinal, 0, 'top_values', column_name, NULL, CAST(ndv AS DOUBLE) FROM u
    WHERE ndv > 0 AND column_name IN ('order_date', 'region', 'product', 'customer', 'channel', 'notes')
  UNION ALL SELECT dataset_id, 4, ordinal, 1, 'cardinality', column_name, NULL, CAST(ndv AS DOUBLE) FROM u
    WHERE column_name IN ('order_date', 'region', 'product', 'customer', 'channel', 'notes')
  UNION ALL SELECT dataset_id, 5, ordinal, 0, 'identifier_like', column_name, NULL, CAST(ndv AS DOUBLE) FROM u WHERE ndv > 0.8 * n_rows
  UNION ALL SELECT dataset_id, 6, list_position(['order_date','region','product','customer','units','unit_price','discount','revenue','cost','rating','promo','channel','notes','load_time'], column_name), 0, 'high_variability', column_name, NULL, std / mean
    FROM mom WHERE mean <> 0 AND std / mean > 1
  UNION ALL SELECT dataset_id, 7, list_position(['order_date','region','product','customer','units','unit_price','discount','revenue','cost','rating','promo','channel','notes','load_time'], column_name), 0, 'skewed', column_name, NULL, skew FROM mom WHERE abs(skew) > 1
  UNION ALL SELECT dataset_id, 8, oa, ob, 'strong_pair', column_a, column_b, abs(r) FROM corr WHERE abs(r) > 0.7
)
SELECT dataset_id, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY g, o1, o2) AS INTEGER) AS rule_order,
       rule, column_name, other_column, value
FROM obs
