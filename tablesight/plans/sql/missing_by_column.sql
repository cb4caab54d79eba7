-- Missing (NULL or NaN) count and share of rows per data column that has any.
WITH m AS (
  SELECT dataset_id, count(*) AS n_rows,
    count(*) - count(order_date) AS order_date, count(*) - count(region) AS region,
    count(*) - count(product) AS product, count(*) - count(customer) AS customer,
    count(*) - count(units) AS units, count_if(unit_price IS NULL OR isnan(unit_price)) AS unit_price,
    count_if(discount IS NULL OR isnan(discount)) AS discount, count_if(revenue IS NULL OR isnan(revenue)) AS revenue,
    count_if(cost IS NULL OR isnan(cost)) AS cost, count(*) - count(rating) AS rating,
    count(*) - count(promo) AS promo, count(*) - count(channel) AS channel,
    count(*) - count(notes) AS notes, count(*) - count(load_time) AS load_time
  FROM upload_rows GROUP BY dataset_id
), u AS (
  UNPIVOT m ON order_date, region, product, customer, units, unit_price, discount, revenue, cost, rating,
              promo, channel, notes, load_time INTO NAME column_name VALUE missing
)
SELECT dataset_id, column_name,
       CAST(list_position(['order_date','region','product','customer','units','unit_price','discount','revenue',
                           'cost','rating','promo','channel','notes','load_time'], column_name) AS INTEGER) AS ordinal,
       missing, round(100.0 * missing / n_rows, 1) AS missing_pct
FROM u WHERE missing > 0
