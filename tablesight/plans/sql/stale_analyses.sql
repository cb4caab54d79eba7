-- Analyses whose dataset got rows after them, with the number of new rows.
WITH r AS (SELECT row_id, any_value(dataset_id) AS dataset_id, any_value(load_time) AS load_time FROM upload_rows GROUP BY row_id)
SELECT a.analysis_id, a.dataset_id, a.ts, count(*) AS new_rows, max(r.load_time) AS newest_load
FROM analyses a JOIN r ON r.dataset_id = a.dataset_id AND (a.ts IS NULL OR r.load_time > a.ts)
GROUP BY ALL
