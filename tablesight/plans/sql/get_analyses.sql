-- Saved analyses that received feedback, looked up by id.
SELECT analysis_id, input_type, analysis_type, model_mode, result,
       CASE WHEN ts IS NULL THEN NULL
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') ||
                 CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       END AS ts_iso
FROM analyses WHERE analysis_id IN (SELECT analysis_id FROM feedback WHERE analysis_id IS NOT NULL)
