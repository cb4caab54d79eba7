-- Missing cells over the 14 data columns and their share of all cells, per dataset.
WITH m AS (
  SELECT dataset_id, count(*) AS n_rows,
    count(*) * 14 - (count(order_date) + count(region) + count(product) + count(customer) + count(units)
      + count_if(NOT isnan(unit_price)) + count_if(NOT isnan(discount)) + count_if(NOT isnan(revenue))
      + count_if(NOT isnan(cost)) + count(rating) + count(promo) + count(channel) + count(notes)
      + count(load_time)) AS missing_cells
  FROM upload_rows GROUP BY dataset_id
)
SELECT dataset_id, missing_cells, n_rows * 14 AS total_cells,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE 100.0 * missing_cells / (n_rows * 14) END AS missing_pct
FROM m
