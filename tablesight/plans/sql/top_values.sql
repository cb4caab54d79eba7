-- The five most frequent values of every text column per dataset, ties by value.
WITH cells AS (
  SELECT dataset_id, column_name, value
  FROM (UNPIVOT (SELECT dataset_id, order_date, region, product, customer, channel, notes FROM upload_rows)
        ON order_date, region, product, customer, channel, notes INTO NAME column_name VALUE value)
), f AS (
  SELECT dataset_id, column_name, value, count(*) AS count FROM cells GROUP BY ALL
)
SELECT dataset_id, column_name, rank, value, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id, column_name ORDER BY count DESC, value) AS INTEGER) AS rank
  FROM f) WHERE rank <= 5
