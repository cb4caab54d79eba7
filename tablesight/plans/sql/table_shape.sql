-- Rows (repeats counted) and data columns of every dataset.
SELECT dataset_id, count(*) AS n_rows, 14 AS n_columns FROM upload_rows GROUP BY dataset_id
