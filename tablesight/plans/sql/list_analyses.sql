-- All analyses newest first with ISO timestamps.
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, analysis_id) AS position, analysis_id, analysis_type, model_mode,
       CASE WHEN ts IS NULL THEN NULL
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') ||
                 CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       END AS ts_iso
FROM analyses
