-- Class of every text column by its distinct count: binary, identifier, groupable or other.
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
SELECT dataset_id, column_name, ordinal, ndv, n_rows,
       CASE WHEN ndv = 2 THEN 'binary' WHEN ndv > 0.8 * n_rows THEN 'identifier'
            WHEN ndv > 2 AND ndv < 0.1 * n_rows THEN 'groupable' ELSE 'other' END AS class
FROM u WHERE column_name IN ('order_date', 'region', 'product', 'customer', 'channel', 'notes')
