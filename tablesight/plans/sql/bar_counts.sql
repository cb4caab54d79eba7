-- Top ten values and the leader of text and flag columns with 1 < ndv < 50.
WITH cells AS (
  SELECT dataset_id, column_name, value
  FROM (SELECT dataset_id, unnest(['order_date', 'region', 'product', 'customer', 'promo', 'channel', 'notes']) AS column_name,
               unnest([order_date, region, product, customer, CAST(promo AS VARCHAR), channel, notes]) AS value FROM upload_rows)
  WHERE value IS NOT NULL
), f AS (
  SELECT dataset_id, column_name, value, count(*) AS count FROM cells GROUP BY ALL
), e AS (
  SELECT *, count(*) OVER (PARTITION BY dataset_id, column_name) AS ndv,
         CAST(row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY count DESC, value) AS INTEGER) AS rank
  FROM f
)
SELECT dataset_id, column_name, rank, value, count, rank = 1 AS is_leader FROM e WHERE ndv > 1 AND ndv < 50 AND rank <= 10
