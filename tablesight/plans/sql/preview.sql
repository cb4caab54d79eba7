-- First five rows of every dataset in row order.
SELECT dataset_id, rank, row_id, order_date, region, product, customer, units, unit_price, discount, revenue, cost,
       rating, promo, channel, notes, load_time
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) AS INTEGER) AS rank FROM upload_rows)
WHERE rank <= 5
