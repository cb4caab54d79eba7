-- Up to three distinct present values per column, in order of first appearance, as text.
WITH cells AS (
  SELECT dataset_id, row_id, column_name, ordinal, value
  FROM (SELECT dataset_id, row_id,
               unnest(['order_date', 'region', 'product', 'customer', 'units', 'unit_price', 'discount', 'revenue', 'cost',
                       'rating', 'promo', 'channel', 'notes', 'load_time']) AS column_name,
               unnest(range(1, 15)) AS ordinal,
               unnest([order_date, region, product, customer, CAST(units AS VARCHAR),
                       CASE WHEN NOT isnan(unit_price) THEN CAST(unit_price + 0.0 AS VARCHAR) END,
                       CASE WHEN NOT isnan(discount) THEN CAST(discount + 0.0 AS VARCHAR) END,
                       CASE WHEN NOT isnan(revenue) THEN CAST(revenue + 0.0 AS VARCHAR) END,
                       CASE WHEN NOT isnan(cost) THEN CAST(cost + 0.0 AS VARCHAR) END,
                       CAST(rating AS VARCHAR), CAST(promo AS VARCHAR), channel, notes, strftime(load_time, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(load_time) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(load_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END]) AS value
        FROM upload_rows)
  WHERE value IS NOT NULL
), f AS (
  SELECT dataset_id, column_name, ordinal, value, min(row_id) AS first_row FROM cells GROUP BY ALL
)
SELECT dataset_id, column_name, CAST(ordinal AS INTEGER) AS ordinal, rank, value
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY first_row) AS INTEGER) AS rank FROM f)
WHERE rank <= 3
